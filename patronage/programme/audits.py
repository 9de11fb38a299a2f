"""Data quality checks that catch extract issues before they drop or duplicate rows downstream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import total
from patronage.operators.lookup import Lookup
from patronage.operators.selection import union_all
from patronage.programme.visits import is_partner_posting
from patronage.workspace import pin

# A posting is late if it is delivered more than this many days after its event date.
MAX_DELIVERY_DELAY_DAYS = 2
REQUIRED_POSTING_COLUMNS = (
    "member_id",
    "points",
    "source_id",
    "point_type_id",
    "point_ts",
)


def audit_member_keys(
    tables: Mapping[str, DataFrame], postings: DataFrame
) -> DataFrame:
    """Count null, duplicate, conflicting and missing member keys and orphan postings per table."""
    keyed_postings = postings.filter("member_id IS NOT NULL")
    posting_counts = pin(
        keyed_postings.groupBy("member_id").agg(F.count("*").alias("postings"))
    )
    return union_all(
        *(_audit_keys(name, table, posting_counts) for name, table in tables.items())
    )


def _audit_keys(
    extract_name: str, table: DataFrame, posting_counts: DataFrame
) -> DataFrame:
    row_counts = table.groupBy(*table.columns).count()
    key_counts = row_counts.groupBy("member_id").agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    has_key = F.col("member_id").isNotNull()
    is_missing = F.col("copies").isNull()
    return key_counts.join(posting_counts, "member_id", "full").select(
        F.lit(extract_name).alias("extract_name"),
        total("copies").alias("n_rows"),
        total(F.when(~has_key, F.col("copies"))).alias("n_null_keys"),
        F.count_if(has_key & ~is_missing).alias("n_members"),
        F.count_if(has_key & (F.col("copies") > 1)).alias("n_repeated"),
        F.count_if(has_key & (F.col("versions") > 1)).alias("n_conflicting"),
        F.count_if(is_missing).alias("n_missing"),
        total(F.when(is_missing, F.col("postings"))).alias("n_orphan_postings"),
    )


def audit_delivery_quality(postings: DataFrame, locations: DataFrame) -> DataFrame:
    """Count duplicate, late, incomplete and unknown-outlet postings per `load_date`."""
    location_codes = locations.select(
        F.col("location_code").alias("source_id"), F.lit(True).alias("listed")
    )
    enriched_postings = Lookup(location_codes.distinct(), "source_id").join(
        postings, "left"
    )
    delay_days = F.datediff("load_date", F.to_date("point_ts"))
    is_incomplete = F.expr(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_POSTING_COLUMNS)
    )
    is_unknown_location = is_partner_posting() & F.expr(
        "source_id IS NOT NULL AND listed IS NULL"
    )
    quality_metrics = enriched_postings.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay_days > MAX_DELIVERY_DELAY_DAYS).alias("n_late"),
        F.count_if(is_incomplete).alias("n_incomplete"),
        F.count_if(is_unknown_location).alias("n_unknown_location"),
    )

    dedup_columns = [name for name in postings.columns if name != "load_date"]
    first_deliveries = postings.groupBy(*dedup_columns).agg(
        F.min("load_date").alias("load_date")
    )
    first_delivery_counts = first_deliveries.groupBy("load_date").agg(
        F.count("*").alias("n_originals")
    )
    return quality_metrics.join(first_delivery_counts, "load_date", "left").selectExpr(
        "load_date",
        "n_rows",
        "n_rows - coalesce(n_originals, 0) AS n_repeats",
        "n_late",
        "n_incomplete",
        "n_unknown_location",
    )


def compute_funnel_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct members in each stage."""
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.count_distinct("member_id").alias("n_members"),
    ]
    return union_all(
        *(
            df.select(F.lit(name).alias("stage"), *agg_exprs)
            for name, df in stages.items()
        )
    )
