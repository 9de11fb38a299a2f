"""Nearest-neighbour search over rating profiles, either exact or approximate with measured recall.

Targets and candidates have a `measure`, sorted `items` and their `centred` ratings. A target also
has the `count` of users who share its profile. Top-k lists hold one extra entry, because a user's
own profile is among its best matches.
"""

from functools import partial
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import total
from patronage.kernels.nearest import merge_lists, nearest_in_tile
from patronage.models.neighbor_index import NeighborIndex
from patronage.operators.ordering import number_rows
from patronage.operators.tiles import Kernel
from patronage.operators.top_matches import (
    MatchSearch,
    StageRecorder,
    Tiles,
    unrecorded,
    pin_with_total_weight,
)
from patronage.parallel import get_shuffle_partitions, spread, run_concurrently
from patronage.workspace import pin, checkpoint_with_metrics

# Initial bucket size for the approximate search, as a multiple of the top-k list length.
BUCKET_LISTS = 16
BUCKET_GROWTH = 4
# Each item in a profile is paired with itself and with this many subsequent items.
PLANE_REACH = 4
# Approximate number of users sampled for an exact search, to estimate recall.
AUDITED_USERS = 1_000
# Safety margin, in standard errors, added to the estimated misses before checking recall.
AUDIT_MARGIN = 3


class ExactSearch(MatchSearch):
    """Exact top-k search that seeds matches from one block, then looks only for better ones.

    Later waves have higher ids and lose ties, so a full list with all scores equal to 1 is final.
    Other targets scan only blocks whose upper bound exceeds their score threshold (`floor`), which
    rises with each wave.
    """

    match_fields = "candidate bigint, score double, n_common bigint"

    def __init__(self, index: NeighborIndex):
        super().__init__(index.limit, index.n_waves)
        self.index = index

    @property
    def n_blocks(self) -> int:
        return self.index.later().n_blocks

    def kernel(self) -> Kernel:
        return partial(nearest_in_tile, limit=self.limit)

    def tiles(self, targets: DataFrame, weight: int, wave: int) -> Tiles:
        return self.index.tiles(targets, weight, wave)

    def can_improve(self, wave: int) -> Column:
        return F.col("floor") < 1


class ApproximateSearch(ExactSearch):
    """Approximate search where at least `min_recall` of all matches score as well as exact ones.

    Two profiles with cosine similarity near 1 have similar angles in the plane of any two shared
    items, and the same sign on any single one. Profiles are therefore sorted by their angle in such
    planes and split into equal-sized buckets. Each target is compared only within its own buckets,
    so the cost is linear in the number of ratings. The bucket size grows until an exact search on a
    sample confirms the recall.
    """

    def __init__(self, index: NeighborIndex, min_recall: float):
        super().__init__(index)
        self.min_recall = min_recall

    def run(
        self, targets: DataFrame, weight: int, recorder: StageRecorder = unrecorded
    ) -> DataFrame:
        return recorder("buckets", partial(self._widened_until_audited, targets))

    def _widened_until_audited(self, targets: DataFrame) -> DataFrame:
        candidates = self.index.members.drop("block", "wave")
        projections = _project_onto_planes(
            targets.unionByName(candidates, allowMissingColumns=True)
        )
        sort_keys = [
            "measure",
            "plane",
            "angle",
            F.xxhash64("target", "candidate", "plane"),
        ]
        ranked_projections, audit_sample = run_concurrently(
            targets.sparkSession,
            partial(number_rows, projections, sort_keys, "place"),
            partial(self._audited, targets),
        )
        bucket_size = BUCKET_LISTS * self.limit
        while True:
            matches = self._search_buckets(ranked_projections, bucket_size)
            matches = matches.join(targets.select("target", "count"), "target")
            matches, metrics = checkpoint_with_metrics(
                matches, n=total(F.expr("count * (size(matches) - 1)"))
            )
            if (
                _estimate_max_misses(audit_sample, matches)
                <= (1 - self.min_recall) * metrics["n"]
            ):
                return matches.drop("count")
            bucket_size *= BUCKET_GROWTH

    def _search_buckets(
        self, ranked_projections: DataFrame, bucket_size: int
    ) -> DataFrame:
        tile_columns = {
            "tile": F.expr(f"int(place DIV {bucket_size})"),
            "block": F.lit(0),
        }
        bucketed = (
            ranked_projections.withColumns(tile_columns)
            .drop("place", "plane", "angle")
            .distinct()
        )
        sides = bucketed.filter("target IS NOT NULL"), bucketed.filter("target IS NULL")
        sides = (side.withColumn("floor", F.lit(0.0)) for side in sides)
        tiles = Tiles(*sides, get_shuffle_partitions(ranked_projections.sparkSession))
        return self._merge_buckets(self.score_tiles(tiles))

    def _merge_buckets(self, matches: DataFrame) -> DataFrame:
        """Merge the per-bucket matches into one top-k list per target.

        Every bucket returns a full list, so lists are shuffled as flat arrays and merged in bulk.
        """
        flattened = matches.select(
            "target", "matches.candidate", "matches.score", "matches.n_common"
        )
        by_target = spread(flattened, "target").sortWithinPartitions("target")
        merged = by_target.mapInArrow(
            partial(merge_lists, self.limit), flattened.schema
        )
        return merged.selectExpr(
            "target", "arrays_zip(candidate, score, n_common) AS matches"
        )

    def _audited(self, targets: DataFrame) -> DataFrame:
        """Sample profiles weighted by user count and compute their `exact` matches.

        The `chance` column holds each profile's inclusion probability.
        """
        n_users = targets.agg(total("count")).first()[0]
        inclusion_probability = F.least(
            F.col("count") * AUDITED_USERS / max(n_users, 1), F.lit(1.0)
        )
        is_sampled = F.expr(f"pmod(xxhash64(target), {2**32}) < chance * {2**32}")
        sample = targets.withColumn("chance", inclusion_probability).filter(is_sampled)
        exact_matches = (
            super()
            .run(*pin_with_total_weight(sample))
            .withColumnRenamed("matches", "exact")
        )
        return pin(
            sample.select("target", "count", "chance").join(exact_matches, "target")
        )


def _estimate_max_misses(audit_sample: DataFrame, matches: DataFrame) -> float:
    """Return an upper confidence bound on the number of missed matches across all users."""
    hits_expr = "array_size(filter(matches, entry -> entry.score >= element_at(exact, -1).score))"
    weighted_misses = F.expr(
        f"(size(exact) - coalesce({hits_expr}, 0)) * count / chance"
    )
    joined = audit_sample.join(matches.select("target", "matches"), "target", "left")
    variance_expr = total((1 - F.col("chance")) * weighted_misses**2)
    estimate, variance = joined.select(total(weighted_misses), variance_expr).first()
    return estimate + AUDIT_MARGIN * sqrt(variance)


def _project_onto_planes(profiles: DataFrame) -> DataFrame:
    """Compute each profile's `angle` in the `plane` of every item and its hash ring successors."""
    axes_expr = "transform(items, (item, i) -> struct(xxhash64(item) AS hash, centred[i] AS value))"
    pair_expr = "sort_array(array(axis, axes[(i + step) % size(axes)]))"
    steps_expr = f"sequence(0, {PLANE_REACH})"
    planes_expr = (
        f"transform(axes, (axis, i) -> transform({steps_expr}, step -> {pair_expr}))"
    )
    return (
        profiles.withColumn("axes", F.expr(f"sort_array({axes_expr})"))
        .selectExpr(
            *profiles.columns,
            f"explode(array_distinct(flatten({planes_expr}))) AS pair",
        )
        .selectExpr(
            "*",
            "xxhash64(pair.hash) plane",
            "atan2(pair[1].value, pair[0].value) angle",
        )
        .drop("pair")
    )
