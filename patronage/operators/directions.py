"""Partition vectors by direction so that maximum inner product search can prune whole blocks.

Sorting by sector groups vectors with similar directions into blocks. Each block is summarized by a
few bounding cones, and a target is routed only to the blocks that those bounds cannot prune.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.kernels import directions
from patronage.kernels.arrays import to_matrix
from patronage.operators.tiles import Kernel
from patronage.operators.top_matches import Tiles

SECTORS_PER_BLOCK, MAX_SECTORS = 16, 1024
# Sample size for fitting sectors: rows per sector, and a cap on the total number of values.
# These only affect data layout, not results.
ROWS_PER_SECTOR, MAX_SAMPLE_VALUES = 32, 1 << 21
# Number of blocks whose cones are compared with the targets in one task.
BLOCKS_PER_PAGE = 256


def with_sectors(df: DataFrame, n_rows: int, n_dims: int, n_blocks: int) -> DataFrame:
    """Assign a `sector` to each `vector`, for rows that will be partitioned into `n_blocks`.

    Nearby sector ids tend to have similar directions. Vectors must have at most `n_dims` elements.
    """
    if n_blocks <= 1:
        return df.withColumn("sector", F.lit(0))
    n_sectors = min(SECTORS_PER_BLOCK * n_blocks, MAX_SECTORS)
    sample_size = min(ROWS_PER_SECTOR * n_sectors, MAX_SAMPLE_VALUES // n_dims, n_rows)
    sample = (
        df.select("vector").sample(sample_size / n_rows, seed=0).toArrow()["vector"]
    )
    axes = directions.fit_axes(to_matrix(sample[:sample_size], n_dims), n_sectors)

    def assign_sectors(vectors: pa.Array) -> pa.Array:
        return directions.assign_sectors(axes, vectors)

    return df.withColumn("sector", F.arrow_udf(assign_sectors, "int")("vector"))


class ConeIndex:
    """Index of the bounding `cones` for a range of `blocks`, paginated as it grows with the data.

    Targets have a unique `target` id, a `vector` and a minimum score `floor` (null if unbounded).
    `total_weight` is the total number of values across all targets.
    """

    def __init__(self, cones: DataFrame, blocks: range):
        cones_in_range = cones.filter(F.col("block").between(blocks[0], blocks[-1]))
        page = F.expr(f"int(block DIV {BLOCKS_PER_PAGE})")
        self._cones = cones_in_range.withColumns(
            {"candidate": F.col("block"), "block": page}
        )
        self._pages = range(
            blocks[0] // BLOCKS_PER_PAGE, blocks[-1] // BLOCKS_PER_PAGE + 1
        )

    def reachable(self, targets: DataFrame, total_weight: int) -> DataFrame:
        """Add the `blocks` that could meet each target's minimum score, one row per target and page."""
        candidate_blocks = self._consult(
            targets, total_weight, directions.reachable_blocks, "blocks array<int>"
        )
        return targets.join(candidate_blocks, "target")

    def likeliest(self, targets: DataFrame, total_weight: int) -> DataFrame:
        """Add the `block` with the highest estimated score for each target."""
        output_fields = "block int, promise double"
        block_scores = self._consult(
            targets, total_weight, directions.likeliest_blocks, output_fields
        )
        best_block = F.max(F.struct("promise", "block")).block.alias("block")
        return targets.join(block_scores.groupBy("target").agg(best_block), "target")

    def _consult(
        self, targets: DataFrame, total_weight: int, kernel: Kernel, output_fields: str
    ) -> DataFrame:
        pages_expr = f"explode(sequence({self._pages[0]}, {self._pages[-1]})) AS block"
        routed_targets = targets.selectExpr("target", "vector", "floor", pages_expr)
        tiles = Tiles.even(routed_targets, total_weight, self._cones, self._pages)
        return tiles.apply(kernel, f"target bigint, {output_fields}")
