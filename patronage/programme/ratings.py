"""Implicit ratings based on each brand's or merchant's share of a member's visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import share_to_rating
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import dense_ids
from patronage.parallel import run_concurrently
from patronage.workspace import pin

# Visit shares are uninformative for members below these visit and brand counts.
MIN_VISITS = 3
MIN_BRANDS = 3
# Only repeat visitors contribute a rating for a merchant.
MIN_MERCHANT_VISITS = 3


def filter_eligible_members(
    totals: DataFrame, min_visits: int = MIN_VISITS, min_brands: int = MIN_BRANDS
) -> DataFrame:
    """Filter `aggregate_member_visits` output to members with enough visits and brands to rate."""
    return totals.filter(
        (F.col("n_visits") >= min_visits) & (F.col("n_brands") >= min_brands)
    )


def compute_brand_ratings(
    brand_counts: DataFrame,
    min_visits: int = MIN_VISITS,
    min_brands: int = MIN_BRANDS,
    per: Sequence[str] = ("member_id",),
) -> DataFrame:
    """Filter visit counts to eligible members and add `total_visits` and `rating`."""
    member_window = Window.partitionBy(*per)
    totals = {
        "total_visits": F.sum("n_visits").over(member_window),
        "_brands": F.count("*").over(member_window),
    }
    return (
        brand_counts.withColumns(totals)
        .filter(
            (F.col("total_visits") >= min_visits) & (F.col("_brands") >= min_brands)
        )
        .withColumn("rating", share_to_rating(F.col("n_visits"), F.col("total_visits")))
        .drop("_brands")
    )


def compute_merchant_ratings(
    band_visits: DataFrame,
    min_visits: int = MIN_MERCHANT_VISITS,
    max_visits: int | None = None,
) -> DataFrame:
    """Compute activity band members' ratings of merchants whose visit count is within the bounds.

    The denominator is the member's total posting count, so their ratings may not sum to 10.
    """
    visit_counts = band_visits.groupBy("member_id", "n_postings", "merchant").count()
    if max_visits is not None:
        visit_counts = visit_counts.filter(F.col("count") <= max_visits)
    rating = share_to_rating(F.col("count"), F.col("n_postings")).alias("rating")
    return visit_counts.filter(F.col("count") >= min_visits).select(
        "member_id", "merchant", rating
    )


def with_matrix_ids(ratings: DataFrame, item_col: str) -> DataFrame:
    """Add dense, 1-based IDs: `user_id` for members and `item_id` for `item_col` values."""
    ratings = pin(ratings.select("member_id", item_col, "rating"))
    user_id_map, item_lookup = run_concurrently(
        ratings.sparkSession,
        lambda: dense_ids(ratings, "member_id", "user_id"),
        lambda: Lookup(
            dense_ids(ratings, item_col, "item_id"), item_col, null_safe=True
        ),
    )
    indexed_ratings = item_lookup.join(ratings).join(user_id_map, "member_id")
    return indexed_ratings.select("member_id", item_col, "rating", "user_id", "item_id")


def with_natural_keys(
    entries: DataFrame, ratings: DataFrame, item_col: str
) -> DataFrame:
    """Prepend `member_id` and `item_col` to matrix entries, using the ID mappings in `ratings`."""
    item_lookup = Lookup(ratings.select("item_id", item_col).distinct(), "item_id")
    user_id_map = ratings.select("user_id", "member_id").distinct()
    keyed_entries = item_lookup.join(entries).join(user_id_map, "user_id")
    return keyed_entries.select("member_id", item_col, *entries.columns)


def compute_rating_distribution(ratings: DataFrame, item_col: str) -> DataFrame:
    """Compute the count and share of each item's ratings per integer rating bucket."""
    buckets = ratings.groupBy(
        item_col, F.floor("rating").cast("int").alias("rating_from")
    )
    share = F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy(item_col))
    return buckets.agg(F.count("*").alias("n_ratings")).withColumn("share", share)


def compute_threshold_grid(
    totals: DataFrame, max_visits: int, max_brands: int
) -> DataFrame:
    """Count the members, ratings and visits retained by each pair of eligibility thresholds.

    Members are pre-aggregated by the highest thresholds they meet, so the grid needs only one pass.
    """
    buckets = totals.groupBy(
        F.least("n_visits", F.lit(max_visits)).cast("int").alias("visits_met"),
        F.least("n_brands", F.lit(max_brands)).cast("int").alias("brands_met"),
    ).agg(
        F.count("*").alias("n_members"),
        F.sum("n_brands").alias("n_ratings"),
        F.sum("n_visits").alias("n_visits"),
    )
    # Add a zero-count bucket at the maximum thresholds so pairs with no members still get a row.
    empty_bucket = totals.sparkSession.range(1).select(
        *map(F.lit, (max_visits, max_brands, 0, 0, 0))
    )
    return (
        buckets.union(empty_bucket)
        .withColumn("min_visits", F.expr("explode(sequence(1, visits_met))"))
        .withColumn("min_brands", F.expr("explode(sequence(1, brands_met))"))
        .groupBy("min_visits", "min_brands")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_members", "n_ratings", "n_visits")
            )
        )
    )
