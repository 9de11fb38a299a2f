"""Popularity model that predicts the user's mean rating plus the item's mean centred rating."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import desc_rounded, snap_to_zero
from patronage.models import matrix, splits
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import number_rows
from patronage.operators.selection import top_per_group
from patronage.parallel import run_concurrently
from patronage.workspace import pin

CHART_PAGE = 10_000


@dataclass(frozen=True)
class PopularityModel:
    """A fitted popularity model. `offsets` has columns `item_id`, `n_ratings` and `item_offset`."""

    offsets: DataFrame

    @classmethod
    def fit(cls, cells: DataFrame) -> "PopularityModel":
        """Fit each item's offset as the unweighted mean of its centred ratings."""
        ratings_by_item = matrix.centre_by_user_mean(cells).groupBy("item_id")
        offset = snap_to_zero(F.avg("centred")).alias("item_offset")
        return cls(ratings_by_item.agg(F.count("*").alias("n_ratings"), offset))

    def predict(self, pairs: DataFrame, known: DataFrame) -> DataFrame:
        """Predict ratings for `pairs` whose item was seen in training and whose user is in `known`."""
        mean_lookup, offset_lookup = run_concurrently(
            pairs.sparkSession,
            lambda: Lookup(matrix.user_means(known), "user_id"),
            lambda: Lookup(self.offsets, "item_id"),
        )
        joined = mean_lookup.join(
            offset_lookup.join(pairs.select(*matrix.CELL_KEY)), skewed_like=pairs
        )
        return joined.select(*matrix.CELL_KEY, _prediction())

    def recommend(self, known: DataFrame, limit: int | None = None) -> DataFrame:
        """Return each user's top `limit` unrated items (all if None), with a 1-based `item_rank`.

        All users share one global item ranking, so a user with n ratings only needs its first
        n + `limit` positions and is never scored against the remaining items. The ranking is
        paginated so that no row holds more than one page of a user's ratings.
        """
        order = [desc_rounded("item_offset"), "item_id"]
        ranking = number_rows(self.offsets.drop("n_ratings"), order, "place", start=0)
        item_lookup = Lookup(ranking, "item_id")
        rank_lookup = Lookup(item_lookup.table, "place")
        limit = item_lookup.n_rows if limit is None else limit

        rated_items = item_lookup.join(known.select(*matrix.CELL_KEY))
        rated_ranks = rated_items.groupBy(
            "user_id", F.expr(f"place - place % {CHART_PAGE} AS page")
        ).agg(F.collect_list("place").alias("taken"))
        max_rank_expr = f"least(n_rated + {limit}, {max(item_lookup.n_rows, 1)}) - 1"
        page_ranks_expr = (
            f"sequence(page, least(page + {CHART_PAGE - 1}, {max_rank_expr}))"
        )
        unrated_ranks_expr = f"slice(array_except({page_ranks_expr}, coalesce(taken, array())), 1, {limit})"
        candidates = (
            matrix.user_means(known)
            .selectExpr(
                "*", f"explode(sequence(0L, {max_rank_expr}, {CHART_PAGE}L)) AS page"
            )
            .join(rated_ranks, ["user_id", "page"], "left")
            .selectExpr(
                "user_id", "user_mean", f"explode({unrated_ranks_expr}) AS place"
            )
        )
        top_items = top_per_group(
            candidates, ["user_id"], ["place"], limit, "item_rank"
        )
        return rank_lookup.join(top_items).select(
            "user_id", "item_rank", "item_id", _prediction()
        )


def cross_validate(
    cells: DataFrame, n_folds: int = splits.N_FOLDS, seed: int = splits.USER_SEED
) -> DataFrame:
    """Return one held-out rating per user, with its `fold` and out-of-fold `prediction`.

    Offsets are means, so every fold's model is derived from one aggregation by item and fold.
    """
    cells = cells.select(*matrix.RATING_COLUMNS)
    user_folds = splits.assign_folds(
        cells.select("user_id").distinct(), ["user_id"], seed, n_folds
    )
    fold_ratings = pin(
        Lookup(user_folds, "user_id").join(
            matrix.centre_by_user_mean(cells), skewed_like=cells
        )
    )
    fold_sums = fold_ratings.groupBy("item_id", "fold").agg(
        F.sum("centred").alias("sum"), F.count("*").alias("n")
    )
    offsets = (
        fold_sums.withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
        )
        .groupBy("item_id", "fold")
        .agg((F.sum("sum") / F.sum("n")).alias("item_offset"))
    )

    split = splits.mask_ratings(
        fold_ratings.select("fold", *matrix.RATING_COLUMNS), seed=seed
    )
    held_out = Lookup(offsets, "item_id", "fold").join(
        split.role("unknown"), "left", fold_ratings
    )
    joined = held_out.join(matrix.user_means(split.role("known")), "user_id", "left")
    return joined.select("fold", *matrix.RATING_COLUMNS, _prediction())


def _prediction() -> Column:
    return snap_to_zero(F.col("user_mean") + F.col("item_offset")).alias("prediction")
