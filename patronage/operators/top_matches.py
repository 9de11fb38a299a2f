"""Exact top-k candidate search per target, without materializing the cross join.

Candidates are partitioned into blocks of bounded size, which are searched in geometrically growing
waves. After each wave, a target's `floor` is the score needed to enter its top k. The target stays
in the search only while a later candidate could reach that score, and is routed only to blocks that
could contain one. Each task processes one tile (a block and a bounded subset of the targets routed
to it) and returns a top-k list per target.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.operators.selection import union_all
from patronage.operators.tiles import Kernel, apply_to_tiles, repartition_round_robin
from patronage.parallel import get_shuffle_partitions, spread
from patronage.workspace import checkpoint_with_metrics

WAVE_GROWTH = 8
TASKS_PER_CORE = 8
# Total target `weight` per tile: the minimum that justifies a separate tile, and the maximum.
MIN_TILE_WEIGHT = 10_000
MAX_TILE_WEIGHT = 2_000_000
# Maximum number of times a single task replicates a block; above this, repartition first.
MAX_COPIES = 32
# Maximum number of match lists merged per target in one aggregation step.
MERGE_WIDTH = 512

# Returns the result of a named stage, either by computing it or by loading an earlier run's output.
StageRecorder = Callable[[str, Callable[[], DataFrame]], DataFrame]


def unrecorded(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a stage without persisting it; the `StageRecorder` for non-resumable searches."""
    return build()


class Tiles(NamedTuple):
    """Targets and candidates to cogroup by `tile`, and the number of tasks to use."""

    targets: DataFrame
    candidates: DataFrame
    n_tasks: int

    @classmethod
    def even(
        cls, targets: DataFrame, weight: int, candidates: DataFrame, blocks: range
    ) -> "Tiles":
        """Build tiles for `blocks` that may each receive all targets, whose total is `weight`.

        Every block is a hot key, so its targets are salted and it is replicated for each salt.
        """
        n_salts = ceil(
            max(weight, 1) / _compute_tile_weight(targets, weight * len(blocks))
        )
        if n_salts > MAX_COPIES:
            candidates = spread(candidates, "block", "candidate")
        tile_offset = f"(block - {blocks.start}) * {n_salts}"
        return cls._salted(
            targets, candidates, tile_offset, str(n_salts), len(blocks) * n_salts
        )

    @classmethod
    def by_load(
        cls, targets: DataFrame, weight: int, load: int, candidates: DataFrame
    ) -> "Tiles":
        """Build tiles for routed targets, salting each block by its share of the total `load`."""
        # Block cost varies with profile size, so allocate two tiles per core.
        tile_weight = max(_compute_tile_weight(targets, load // 2), 4 * MIN_TILE_WEIGHT)
        salt_count = F.expr(f"int(ceil(sum(weight) / {tile_weight})) AS salts")
        lookup = Lookup(targets.groupBy("block").agg(salt_count), "block")
        candidates = lookup.join_even(candidates)
        max_salts = ceil(weight / tile_weight)
        if max_salts > MAX_COPIES:
            candidates = spread(candidates, "candidate")
        # Tile ID wraparound is harmless: colliding tiles are just searched together.
        tile_offset = f"int(block * {max_salts}L % {2**30})"
        n_tiles = max(
            min(lookup.n_rows * max_salts, lookup.n_rows + load // tile_weight), 1
        )
        return cls._salted(
            lookup.join(targets), candidates, tile_offset, "salts", n_tiles
        )

    @classmethod
    def _salted(
        cls,
        targets: DataFrame,
        candidates: DataFrame,
        offset: str,
        salts: str,
        n_tiles: int,
    ) -> "Tiles":
        n_cores = targets.sparkSession.sparkContext.defaultParallelism
        max_tasks = max(
            n_cores * TASKS_PER_CORE, get_shuffle_partitions(targets.sparkSession)
        )
        return cls(
            targets.selectExpr("*", f"{offset} + pmod(hash(target), {salts}) AS tile"),
            candidates.selectExpr(
                "*", f"explode(sequence({offset}, {offset} + {salts} - 1)) tile"
            ),
            min(n_tiles, max_tasks),
        )

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply `kernel` to every tile and return the combined results."""
        return apply_to_tiles(
            self.targets, self.candidates, "tile", self.n_tasks, kernel, schema
        )


class MatchSearch(ABC):
    """Base class for top-k search; subclasses provide the candidates, scoring and pruning.

    Each target has a unique `target` key and a `weight`, the number of values a task holds for that
    row. The first wave is a single block. Matches rank by descending score, with ties broken by
    ascending `candidate`.
    """

    match_fields = "candidate bigint, score double"
    n_blocks: int

    def __init__(self, limit: int, n_waves: int):
        self.limit, self.n_waves = limit, n_waves

    @abstractmethod
    def kernel(self) -> Kernel:
        """Return the per-tile function that finds each `target`'s `matches` in a `block`."""

    @abstractmethod
    def tiles(self, targets: DataFrame, weight: int, wave: int) -> Tiles:
        """Route targets to each `block` in the wave that could contain a match."""

    @abstractmethod
    def can_improve(self, wave: int) -> Column:
        """Return whether a candidate in this or a later wave could beat a full list's `floor`."""

    def run(
        self, targets: DataFrame, weight: int, recorder: StageRecorder = unrecorded
    ) -> DataFrame:
        """Return each matched target with its `matches`, sorted from best to worst.

        `targets` and `weight` come from `pin_with_total_weight`. Each wave's results pass through
        `recorder`, so an interrupted search can resume from its last completed wave.
        """
        targets = targets.selectExpr("*", "double(NULL) AS floor")
        completed_dfs = []
        for wave in range(self.n_waves - 1):
            state_df = recorder(
                f"wave_{wave}", partial(self._standings, targets, weight, wave)
            )
            state_df, weight = pin_with_total_weight(state_df, "if(is_open, weight, 0)")
            if weight == 0:
                return select_match_lists(*completed_dfs, state_df)
            completed_dfs.append(state_df.filter("NOT is_open"))
            targets = state_df.filter("is_open")
        build_final = partial(self._lists, targets, weight, self.n_waves - 1)
        return select_match_lists(
            *completed_dfs, recorder(f"wave_{self.n_waves - 1}", build_final)
        )

    def score_tiles(self, tiles: Tiles) -> DataFrame:
        """Return the top matches per target and tile."""
        target_type = tiles.targets.schema["target"].dataType.simpleString()
        schema = f"target {target_type}, block int, matches array<struct<{self.match_fields}>>"
        return tiles.apply(self.kernel(), schema)

    def merge(self, matches_df: DataFrame, n_blocks: int) -> DataFrame:
        """Merge matches from up to `n_blocks` blocks into a deduplicated top-k list per target."""
        keyed = "transform(flatten(collect_list(matches)), m -> struct(-m.score, m.candidate, m))"
        deduplicated = (
            "filter(pool, (m, i) -> i = 0 OR m.candidate <> get(pool, i - 1).candidate)"
        )
        for _ in range(ceil(log(n_blocks + 1, MERGE_WIDTH))):
            matches_df = (
                matches_df.groupBy(
                    "target", F.expr(f"block DIV {MERGE_WIDTH} AS block")
                )
                .agg(F.expr(f"sort_array({keyed}).m AS pool"))
                .withColumn(
                    "matches", F.expr(f"slice({deduplicated}, 1, {self.limit})")
                )
            )
        return matches_df.select("target", "matches")

    def _lists(self, targets: DataFrame, weight: int, wave: int) -> DataFrame:
        new_matches = self.score_tiles(
            self.tiles(targets.drop("matches", "is_open"), weight, wave)
        )
        if wave == 0:
            return select_match_lists(new_matches)
        previous_matches = select_match_lists(targets).withColumn("block", F.lit(0))
        return self.merge(new_matches.unionByName(previous_matches), self.n_blocks)

    def _standings(self, targets: DataFrame, weight: int, wave: int) -> DataFrame:
        """Return each target's state after a wave. `floor` is null until its match list is full."""
        matches_df = self._lists(targets, weight, wave)
        joined_df = targets.drop("matches").join(matches_df, "target", "left")
        state_df = joined_df.withColumn(
            "floor", F.get("matches", self.limit - 1)["score"]
        )
        return state_df.withColumn(
            "is_open", F.coalesce(self.can_improve(wave + 1), F.lit(True))
        )


def select_match_lists(*targets: DataFrame) -> DataFrame:
    """Union the inputs' `target` and `matches` columns, dropping rows with nulls."""
    return union_all(*(df.select("target", "matches") for df in targets)).dropna()


def pin_with_total_weight(
    df: DataFrame, weight: str = "weight"
) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with the sum of the `weight` expression."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, weight=F.sum(F.expr(weight)))
    return checkpointed_df, metrics["weight"] or 0


def _compute_tile_weight(targets: DataFrame, load: int) -> int:
    load_per_core = ceil(load / targets.sparkSession.sparkContext.defaultParallelism)
    return min(max(load_per_core, MIN_TILE_WEIGHT), MAX_TILE_WEIGHT)
