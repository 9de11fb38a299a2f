"""Block index of candidate neighbours, with per-block summaries that bound their similarities.

Ties are broken by the lower id, so candidates are searched in id ranges (waves), each about eight
times the size of all earlier waves combined. Within a wave, candidates are sorted by size, item set
and direction, which clusters similar candidates and keeps block bounds tight. Building the index
takes one sort, and its size is linear in the number of ratings. Pairs of users or item sets are
never enumerated.
"""

from collections.abc import Callable
from functools import cache, partial
from math import ceil
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.numeric import total
from patronage.kernels.index_blocks import cut_blocks, route_tile
from patronage.kernels.memory import releasing
from patronage.operators.top_matches import WAVE_GROWTH, Tiles, pin_with_total_weight
from patronage.sources.folders import read_json, write_json
from patronage.workspace import checkpoint_with_metrics

# Blocks sorted and built per task, and summary cells per shard (shelf), which one task probes.
BLOCKS_PER_TASK = 4
SHELF_CELLS = 2_000_000
# Each summary counts as at least this many cells, which caps a target's block list per shard.
MIN_SUMMARY_CELLS = 8_000

_MEMBER = "block int, measure string, candidate bigint, items array<bigint>, centred array<double>"
_SUMMARY = "min_size int, max_size int, low array<double>, high array<double>, is_common array<boolean>"
_ENTRY = f"{_MEMBER}, {_SUMMARY}, wave int"
_PROFILE = "block", "measure", "candidate", "items", "centred"
# Space-filling curve key: interleave the leading bits of the unit vector's coordinates and decode
# them as a Gray code. Consecutive keys differ along one axis only, which keeps block bounds tight.
# The squared norm is a lambda argument so it is computed once; a column might be inlined per bit.
_CURVE = """
    aggregate(centred, 0D, (squares, x) -> squares + x * x, squares ->
        aggregate(sequence(0, 31), 0L, (place, bit) -> 2 * place + (place + floor(
            (centred[bit % size(centred)] / sqrt(squares) + 1) * pow(2, bit DIV size(centred))
        )) % 2))"""


class RemainingWaves(NamedTuple):
    """All blocks after the first, with the number of summary shards in each of their waves."""

    members: DataFrame
    summaries: DataFrame
    n_blocks: int
    n_shelves: list[int]


class NeighborIndex:
    """Candidate index for top-k searches of up to `limit` matches per target.

    Wave 0 is the `first` block, which is scanned for every target. It needs no sorting, so it can
    be searched while the remaining waves are still being built.
    """

    def __init__(
        self,
        first_block: DataFrame,
        limit: int,
        n_waves: int,
        arrange: Callable[[], RemainingWaves],
    ):
        self.first = first_block
        self.limit = limit
        self.n_waves = n_waves
        self._arrange = cache(arrange)
        self._arranging = Lock()

    @classmethod
    def build(cls, candidates: DataFrame, limit: int, block_cells: int) -> Self:
        """Index rows of `measure`, `candidate`, sorted `items` and their `centred` ratings."""
        candidates, wave_starts, n_cells = _compute_wave_boundaries(
            candidates, block_cells
        )
        wave_expr = " + ".join(
            ["0", *(f"int(candidate >= {start})" for start in wave_starts)]
        )
        candidates = candidates.selectExpr("*", f"{wave_expr} AS wave")
        n_waves = len(wave_starts) + 1
        first_block = candidates.where("wave = 0").selectExpr(
            "0 AS block", *_PROFILE[1:]
        )
        build_remaining = partial(
            _build_remaining_waves,
            candidates.where("wave > 0"),
            n_waves,
            n_cells,
            block_cells,
        )
        return cls(first_block, limit, n_waves, build_remaining)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index that `write` saved to `folder`."""

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(_ENTRY).parquet(f"{folder}/{name}")

        def read_remaining_waves() -> RemainingWaves:
            sizes = read_json(spark, f"{folder}/later.json")
            return RemainingWaves(
                read_table("members"), read_table("summaries"), **sizes
            )

        metadata = read_json(spark, f"{folder}/shape.json")
        return cls(
            read_table("first").select(*_PROFILE),
            **metadata,
            arrange=read_remaining_waves,
        )

    def write(self, folder: str) -> None:
        """Write the index partitioned by wave, so a search reads only the waves it needs."""
        spark = self.first.sparkSession
        self.first.write.parquet(f"{folder}/first")
        if remaining := self.later():
            remaining.members.write.parquet(f"{folder}/members", partitionBy="wave")
            remaining.summaries.write.parquet(f"{folder}/summaries", partitionBy="wave")
            sizes = {"n_blocks": remaining.n_blocks, "n_shelves": remaining.n_shelves}
            write_json(spark, f"{folder}/later.json", sizes)
        write_json(
            spark,
            f"{folder}/shape.json",
            {"limit": self.limit, "n_waves": self.n_waves},
        )

    def later(self) -> RemainingWaves | None:
        """Return the remaining waves, if any. They are built once, on first access."""
        with self._arranging:
            return self._arrange() if self.n_waves > 1 else None

    @property
    def members(self) -> DataFrame:
        """All candidates in the index."""
        remaining = self.later()
        return (
            self.first.union(remaining.members.drop("wave"))
            if remaining
            else self.first
        )

    def tiles(self, targets: DataFrame, weight: int, wave: int) -> Tiles:
        """Pair each target with the blocks in `wave` whose upper bound exceeds its `floor`."""
        if wave == 0:
            return Tiles.even(
                targets.selectExpr("*", "0 AS block"), weight, self.first, range(1)
            )
        routes, total_load = pin_with_total_weight(
            self._routes(targets, weight, wave), "bigint(weight) * size(blocks)"
        )
        routed_targets = routes.selectExpr(
            "* EXCEPT (blocks)", "explode(blocks) AS block"
        )
        return Tiles.by_load(
            routed_targets,
            weight,
            total_load,
            self.later().members.where(f"wave = {wave}"),
        )

    def _routes(self, targets: DataFrame, weight: int, wave: int) -> DataFrame:
        """Find each target's blocks by probing the wave's summaries in bounded-size shards."""
        remaining = self.later()
        n_shards = remaining.n_shelves[wave - 1]
        summaries = remaining.summaries.where(f"wave = {wave}").withColumnRenamed(
            "block", "number"
        )
        shards = summaries.selectExpr("*", f"pmod(hash(number), {n_shards}) AS block")
        probes = targets.selectExpr(
            "*", f"explode(sequence(0, {n_shards - 1})) AS block"
        )
        target_ddl = ", ".join(
            f"`{name}` {type_name}" for name, type_name in targets.dtypes
        )
        tiles = Tiles.even(probes, weight, shards, range(n_shards))
        return tiles.apply(route_tile, f"{target_ddl}, blocks array<int>")


def _compute_wave_boundaries(
    candidates: DataFrame, block_cells: int
) -> tuple[DataFrame, list[int], int]:
    """Return the checkpointed candidates, the start ids of waves after 0, and the cell count."""
    quantiles = [step / WAVE_GROWTH for step in range(1, WAVE_GROWTH)]
    metric_exprs = {
        "n_cells": total(F.size("items")),
        "ids": F.percentile_approx("candidate", quantiles),
    }
    candidates, prefix_stats = checkpoint_with_metrics(candidates, **metric_exprs)
    wave_starts, n_cells = [], prefix_stats["n_cells"]
    while prefix_stats["n_cells"] > block_cells:
        wave_starts.append(
            prefix_stats["ids"][
                max(WAVE_GROWTH * block_cells // prefix_stats["n_cells"] - 1, 0)
            ]
        )
        prefix = candidates.where(F.col("candidate") < wave_starts[-1])
        prefix_stats = dict(
            zip(metric_exprs, prefix.agg(*metric_exprs.values()).first())
        )
    return candidates, wave_starts, n_cells


def _build_remaining_waves(
    candidates: DataFrame, n_waves: int, n_cells: int, block_cells: int
) -> RemainingWaves:
    n_partitions = ceil(n_cells / block_cells / BLOCKS_PER_TASK)
    sort_keys = "wave", "measure", F.size("items"), "items", "curve", "candidate"
    with_curve_key = candidates.withColumn("curve", F.expr(_CURVE))
    sorted_candidates = with_curve_key.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = StructType.fromDDL(_ENTRY)
    sizes = {"block_cells": block_cells, "n_partitions": n_partitions}
    build_blocks = partial(
        releasing, partial(cut_blocks, **sizes, schema=to_arrow_schema(schema))
    )
    summary_cells_expr = (
        f"if(candidate IS NULL, greatest(size(items), {MIN_SUMMARY_CELLS}), 0)"
    )
    shard_count_expr = (
        f"ceil(sum(if(wave = {{}}, {summary_cells_expr}, 0)) / {SHELF_CELLS})".format
    )
    entries, metrics = checkpoint_with_metrics(
        sorted_candidates.withColumn("partition", F.spark_partition_id()).mapInArrow(
            build_blocks, schema
        ),
        n_blocks=F.max("block") + 1,
        n_shelves=F.array(
            *(F.expr(shard_count_expr(wave)) for wave in range(1, n_waves))
        ),
    )
    members = entries.where("candidate IS NOT NULL").select(*_PROFILE, "wave")
    return RemainingWaves(members, entries.where("candidate IS NULL"), **metrics)
