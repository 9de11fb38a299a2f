"""Sketch-based estimates for when name or member cardinality is too high for exact counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import year_month
from patronage.functions.text import Rule, apply_rules
from patronage.kernels.frequent import frequent_values
from patronage.operators.lookup import Lookup
from patronage.programme import merchants

# Frequent-items sketch capacity. The count error is at most the total row count divided by this.
TRACKED_NAMES = 20_000
# 2^14 HyperLogLog registers give a standard error of 0.8%; small cardinalities are nearly exact.
REACH_PRECISION = 14
ALL_MONTHS = 0
# A percentile's rank error is at most the member count divided by this.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def estimate_top_names(
    postings: DataFrame, rules: Sequence[Rule], limit: int = merchants.TOP_MERCHANTS
) -> DataFrame:
    """Estimate the top `limit` merchant names, shuffling one sketch per task instead of all names.

    A sketch is always filled to capacity if its task saw enough names, even with no heavy hitters.
    """
    names = postings.select(apply_rules(F.col("description"), rules).alias("value"))
    build_sketch = partial(frequent_values, capacity=max(TRACKED_NAMES, limit))
    sketches = names.mapInArrow(build_sketch, "value string, n bigint")
    estimated_count = F.greatest(F.sum("n"), F.count("*")).alias("estimated_postings")
    estimates = sketches.groupBy(F.col("value").alias("merchant_name")).agg(
        estimated_count
    )
    return merchants.rank_names(estimates, limit, "estimated_postings")


def estimate_member_reach(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count postings and estimate distinct members per merchant, by month and overall.

    The overall estimate merges the monthly sketches, so a member seen in several months counts once.
    """
    valid_postings = postings.filter("description IS NOT NULL AND point_ts IS NOT NULL")
    name_lookup = Lookup(
        merchants.map_descriptions_to_merchants(valid_postings, rules).drop(
            "n_postings"
        ),
        "description",
    )
    monthly_sketches = (
        name_lookup.join(valid_postings)
        .groupBy("merchant_name", year_month("point_ts").alias("month"))
        .agg(
            F.count("*").alias("n_postings"),
            F.hll_sketch_agg("member_id", REACH_PRECISION).alias("members"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "visit_month", F.explode(F.array("month", F.lit(ALL_MONTHS)))
        )
        .groupBy("merchant_name", "visit_month")
        .agg(
            F.sum("n_postings").alias("n_postings"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias(
                "estimated_members"
            ),
        )
    )


def estimate_activity_percentiles(
    postings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the posting count per member, without interpolation."""
    fractions = [pct / 100 for pct in percentiles]
    summary = merchants.count_postings_per_member(postings).select(
        F.count("*").alias("n_members"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("n_postings", fractions, PERCENTILE_ACCURACY).alias(
            "n_postings"
        ),
    )
    exploded = summary.select("n_members", F.inline(F.arrays_zip("pct", "n_postings")))
    return exploded.select("pct", "n_members", "n_postings")
