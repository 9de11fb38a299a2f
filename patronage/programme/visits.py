"""Filter point-earning postings and derive visits to partner restaurants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.operators.selection import keep_first
from patronage.programme.settings import DEFAULT_PROGRAMME, ProgrammeConfig
from patronage.sources.catalog import Catalog

# Deduplication key: postings that match on these columns are the same visit, even if redelivered.
VISIT_KEY = ["member_id", "points", "source_id", "point_ts"]
VISIT_COLUMNS = ["member_id", "points", "source_id", "brand_code", "point_ts"]


def is_card_purchase(programme: ProgrammeConfig = DEFAULT_PROGRAMME) -> Column:
    """Return a predicate matching bank card postings."""
    return F.col("source_id") == programme.card_source


def is_partner_posting(programme: ProgrammeConfig = DEFAULT_PROGRAMME) -> Column:
    """Return a predicate matching restaurant partner postings."""
    return F.col("point_type_id") == programme.partner_type


def filter_earning_postings(
    postings: DataFrame, programme: ProgrammeConfig = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return card purchases and partner postings that earned points."""
    is_eligible = is_card_purchase(programme) | is_partner_posting(programme)
    return postings.filter(is_eligible & (F.col("points") > 0))


def filter_visit_postings(
    postings: DataFrame, programme: ProgrammeConfig = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return partner postings that earned points and have no nulls in the visit key."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in VISIT_KEY)
    return postings.filter(
        is_partner_posting(programme) & (F.col("points") > 0)
    ).filter(key_not_null)


def build_outlet_brand_lookup(locations: DataFrame) -> Lookup:
    """Build a lookup from `source_id` to brand, keeping the first row for duplicate codes."""
    outlets = locations.select(
        F.col("location_code").alias("source_id"), "brand_code", "row_order"
    )
    return Lookup(
        keep_first(outlets, "source_id", ["row_order"]).drop("row_order"), "source_id"
    )


def deduplicate_locations(catalog: Catalog) -> DataFrame:
    """Return the first record for each location code, ordered by file name and line number."""
    schema = {"location_code": "bigint", "brand_code": "string"}
    locations = catalog.table("locations", schema, with_place=True).dropna(
        subset="location_code"
    )
    return keep_first(
        locations, "location_code", ["file_name", "line_no"], n_records=F.count("*")
    )


def with_brand(postings: DataFrame, outlets: Lookup) -> DataFrame:
    """Add the outlet's `brand_code` to each posting, dropping postings with no known brand."""
    return outlets.join(postings).filter("brand_code IS NOT NULL")


def get_distinct_visits(
    postings: DataFrame, outlets: Lookup, programme: ProgrammeConfig = DEFAULT_PROGRAMME
) -> DataFrame:
    """Return deduplicated visits to partner outlets. `postings` may be a streaming DataFrame."""
    visits = with_brand(filter_visit_postings(postings, programme), outlets).select(
        *VISIT_COLUMNS
    )
    # Locations may change across a stream restart, so leave the brand out of the deduplication key.
    return visits.dropDuplicates(VISIT_KEY) if visits.isStreaming else visits.distinct()


def count_visits_by_brand(visits: DataFrame) -> DataFrame:
    """Compute `n_visits` per member and brand. Rows per member are bounded by the brand count."""
    return visits.groupBy("member_id", "brand_code").agg(F.count("*").alias("n_visits"))


def aggregate_member_visits(brand_counts: DataFrame) -> DataFrame:
    """Compute `n_visits` and `n_brands` per member."""
    return brand_counts.groupBy("member_id").agg(
        F.sum("n_visits").alias("n_visits"), F.count("*").alias("n_brands")
    )
