"""Seeded, exact-size holdout splits. Assignment depends only on ids, not ratings or row order.

Splitting scans the ratings several times, so the input should be materialized first.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.matrix import CELL_KEY, RATING_COLUMNS
from patronage.operators.draws import build_exact_sample_filter, ticket
from patronage.operators.ordering import number_rows
from patronage.operators.selection import top_per_group
from patronage.workspace import pin

USER_SEED = 5
ROW_SEED = 1
TRAIN_SHARE = 0.8
ALL_BUT_ONE = -1
N_FOLDS = 5


@dataclass(frozen=True)
class Split:
    """Ratings labelled with a `split_role`."""

    cells: DataFrame

    def role(self, *roles: str) -> DataFrame:
        """Return the ratings with any of the given roles."""
        return self.cells.filter(F.col("split_role").isin(*roles)).drop("split_role")


def with_random_rank(df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Add `draw_rank`, each key's 1-based position in a seeded random order."""
    hashed = df.withColumn("_ticket", ticket(seed, *keys))
    return number_rows(hashed, ["_ticket", *keys], "draw_rank").drop("_ticket")


def assign_folds(
    df: DataFrame, keys: list[str], seed: int, n_folds: int = N_FOLDS
) -> DataFrame:
    """Randomly assign rows to folds whose sizes differ by at most one."""
    fold = (F.col("draw_rank") % n_folds).cast("int")
    return with_random_rank(df, keys, seed).withColumn("fold", fold).drop("draw_rank")


def assign_users(
    ratings: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = USER_SEED
) -> DataFrame:
    """Assign each user a `draw_rank` and a `split_role` of train or test."""
    users = with_random_rank(ratings.select("user_id").distinct(), ["user_id"], seed)
    is_train = F.col("draw_rank") <= _make_sample_size_fn(train_fraction)(users.count())
    return users.withColumn("split_role", F.when(is_train, "train").otherwise("test"))


def hold_out_users(
    ratings: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    n_given: int = ALL_BUT_ONE,
    seed: int = USER_SEED,
) -> Split:
    """Label training users' ratings as train, and test users' ratings as known or unknown.

    A positive `n_given` sets the number of known ratings per test user; a negative value sets the
    number held out.
    """
    users = pin(ratings.select("user_id").distinct())
    is_train = build_exact_sample_filter(
        users, ticket(seed, "user_id"), _make_sample_size_fn(train_fraction)
    )
    train_ratings = ratings.filter(is_train).withColumn("split_role", F.lit("train"))
    return Split(
        pin(
            train_ratings.unionByName(
                mask_ratings(ratings.filter(~is_train), n_given, seed).cells
            )
        )
    )


def mask_ratings(
    ratings: DataFrame, n_given: int = ALL_BUT_ONE, seed: int = USER_SEED
) -> Split:
    """Label each rating as known or unknown, treating every user as a test user."""
    order = [ticket(seed, *CELL_KEY), "item_id"]
    sampled_keys = top_per_group(
        ratings.select(*CELL_KEY), ["user_id"], order, abs(n_given), "_turn"
    )
    is_known = F.isnotnull("_turn") if n_given >= 0 else F.isnull("_turn")
    role = F.when(is_known, "known").otherwise("unknown").alias("split_role")
    return Split(
        ratings.join(sampled_keys, CELL_KEY, "left").select(*ratings.columns, role)
    )


def hold_out_cells(ratings: DataFrame, seed: int = ROW_SEED) -> Split:
    """Split ratings into train and test. Test size is the user count rounded to the nearest five."""
    ratings = ratings.select(*RATING_COLUMNS)
    n_users = ratings.select("user_id").distinct().count()
    is_test = build_exact_sample_filter(
        ratings, ticket(seed, *CELL_KEY), lambda n_ratings: 5 * round(n_users / 5)
    )
    return Split(
        ratings.withColumn("split_role", F.when(is_test, "test").otherwise("train"))
    )


def _make_sample_size_fn(fraction: float) -> Callable[[int], int]:
    """Return a function that maps a row count to a sample size, rounding down.

    `fraction` is parsed as an exact decimal, since 0.7 * 90 is just below 63 in floating point.
    """
    return lambda n_rows: floor(Fraction(str(fraction)) * n_rows)
