"""User profiles of mean-centred ratings, used to compute similarities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import array_sum, snap_to_zero
from patronage.models import matrix
from patronage.operators.lookup import Lookup
from patronage.workspace import pin

# Maximum number of ratings packed into one row.
MAX_PROFILE_CELLS = 20_000

_CELL_COLUMNS = ["user_id", "n_rated", "item_id", "centred"]


@dataclass(frozen=True)
class Profiles:
    """User profiles, `packed` as one row each with `user_mean`, sorted `items` and `centred` ratings.

    Users with too many ratings for one row, such as house accounts, are stored in `unpacked` with
    one row per rating, distributed across tasks. `unpacked` is None if there are no such users.
    """

    packed: DataFrame
    unpacked: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame, max_cells: int = MAX_PROFILE_CELLS) -> "Profiles":
        """Build profiles for all users in `ratings`. The input is scanned more than once."""
        heavy_users = Lookup(
            matrix.user_means(ratings).filter(F.col("n_rated") > max_cells), "user_id"
        )
        if not heavy_users.n_rows:
            return cls(pin(_pack_profiles(ratings)))
        unpacked = heavy_users.join(ratings).withColumn(
            "centred", matrix.centred_rating()
        )
        return cls(
            pin(_pack_profiles(heavy_users.join(ratings, "anti"))),
            pin(unpacked.select(*_CELL_COLUMNS, "user_mean")),
        )

    def cells(self) -> DataFrame:
        """Return one row per rating, with `user_id`, `n_rated`, `item_id` and `centred`."""
        explode_expr = "inline(arrays_zip(items, centred)) AS (item_id, centred)"
        return self._with_unpacked(
            self.packed.selectExpr("user_id", "size(items) n_rated", explode_expr)
        )

    def means(self) -> DataFrame:
        """Return each user's mean rating as `user_mean`."""
        return self._with_unpacked(self.packed.select("user_id", "user_mean"))

    def _with_unpacked(self, df: DataFrame) -> DataFrame:
        if self.unpacked is None:
            return df
        return df.union(self.unpacked.select(*df.columns).distinct())


def _pack_profiles(ratings: DataFrame) -> DataFrame:
    sorted_ratings = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    rating_values = F.col("cells.rating")
    user_mean = F.col("user_mean")
    return (
        ratings.groupBy("user_id")
        .agg(sorted_ratings.alias("cells"))
        .withColumn("user_mean", array_sum(rating_values) / F.size("cells"))
        .select(
            "user_id",
            "user_mean",
            F.col("cells.item_id").alias("items"),
            F.transform(
                rating_values, lambda rating: snap_to_zero(rating - user_mean)
            ).alias("centred"),
        )
    )
