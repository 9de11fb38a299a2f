"""Sparse rating matrix, stored as one row per observed cell. Missing cells are unknown, not 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import snap_to_zero
from patronage.operators.lookup import Lookup

CELL_KEY = ["user_id", "item_id"]
RATING_COLUMNS = [*CELL_KEY, "rating"]


def filter_valid_triplets(triplets: DataFrame) -> DataFrame:
    """Keep rows with non-null user and item ids and a finite rating."""
    with_ids = triplets.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    return with_ids.filter(F.abs("rating") < float("inf"))


def from_triplets(triplets: DataFrame) -> DataFrame:
    """Sum the valid ratings per user and item, counting the source rows in `n_rows`."""
    grouped = filter_valid_triplets(triplets).groupBy(*CELL_KEY)
    return grouped.agg(F.sum("rating").alias("rating"), F.count("*").alias("n_rows"))


def summary(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix's size, density and mean. Null item ids count as one item."""
    has_null_item = F.count_if(F.isnull("item_id")) > 0
    stats = ratings.select(
        F.count_distinct("user_id").alias("n_users"),
        (F.count_distinct("item_id") + has_null_item.cast("int")).alias("n_items"),
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )
    density_expr = "try_divide(n_ratings, CAST(n_users AS double) * n_items) AS density"
    return stats.selectExpr(
        "n_users", "n_items", "n_ratings", density_expr, "mean_rating"
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute each user's mean rating (`user_mean`) and rating count (`n_rated`)."""
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.count("*").alias("n_rated")
    )


def centred_rating() -> Column:
    """Return the mean-centred rating: `rating` minus `user_mean`."""
    return snap_to_zero(F.col("rating") - F.col("user_mean"))


def centre_by_user_mean(ratings: DataFrame) -> DataFrame:
    """Add `user_mean` and the `centred` rating."""
    mean_lookup = Lookup(user_means(ratings).drop("n_rated"), "user_id")
    return mean_lookup.join(ratings).withColumn("centred", centred_rating())


def pivot_item_predictions(
    df: DataFrame, predictions: DataFrame, item_ids: Sequence[int]
) -> DataFrame:
    """Add a prediction column `m<item_id>` to `df` for each of `item_ids`, null where missing."""
    item_columns = [
        F.max(F.when(F.col("item_id") == item_id, F.col("prediction"))).alias(
            f"m{item_id}"
        )
        for item_id in item_ids
    ]
    return df.join(
        predictions.groupBy(*df.columns).agg(*item_columns), df.columns, "left"
    )
