"""Best-fit decreasing bin packing of indivisible groups of rows into few, balanced shards.

Spark computes the group sizes and sorts by them. The driver streams only the exact size histogram,
which is small: a total size of n allows fewer than sqrt(2n) distinct sizes. The packing is
expressed as ranges over the sorted groups.
"""

from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import bin_packing, frames
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import number_rows
from patronage.workspace import checkpoint_compact


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    order_by: Column,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within it.

    Pass either `capacity` to pack rows into few shards, or `n_shards` to get shards of nearly equal
    size. Rows with the same `group_key` get consecutive slots in one shard, sorted by `order_by`. A
    group that exceeds the capacity gets its own shard. With too few groups, some shards stay empty.

    Null keys form a regular group, null sizes count as 0, and the minimum group size is 1. Groups
    of equal size are assigned in key order. Duplicate rows each get a slot. Existing `shard` and
    `slot` columns are overwritten, and all others are preserved. No task has to hold an entire
    group, however long its texts are. Empty input gives empty output.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    wrapped_df = frames.wrap_row(
        df, size=size.cast("long"), key=group_key, rank=order_by
    )
    # A unique tie-breaker prevents identical rows from skewing a single range partition.
    wrapped_df = checkpoint_compact(
        wrapped_df.withColumn("serial", F.monotonically_increasing_id())
    )
    group_size = F.greatest(F.sum("size"), F.lit(1)).alias("load")
    groups = checkpoint_compact(wrapped_df.groupBy("key").agg(group_size))

    range_ends, shard_ids = _plan_shard_ranges(groups, capacity, n_shards)
    shard = frames.apply_arrow_kernel(
        lambda positions: pa.array(
            shard_ids[np.searchsorted(range_ends, positions, "right")]
        ),
        "int",
        "place",
    )

    groups = number_rows(groups, [F.desc("load"), "key"], "place", start=0)
    shard_lookup = Lookup(
        groups.select("key", "place", shard.alias("shard")), "key", null_safe=True
    )
    assigned_df = checkpoint_compact(shard_lookup.join(wrapped_df))
    numbered_df = number_rows(
        assigned_df, ["shard", "place", "rank", "serial"], "position"
    )
    shard_offsets = Lookup(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first")), "shard"
    )
    slot = F.col("position") - F.col("first")
    return frames.unwrap_row(
        shard_offsets.join(numbered_df), "shard", slot.alias("slot")
    )


def _plan_shard_ranges(
    groups: DataFrame, capacity: int | None, n_shards: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and shard id of each range of groups, sorted by descending load."""
    histogram = groups.groupBy("load").count().orderBy(F.desc("load")).toLocalIterator()
    if capacity:
        runs = bin_packing.best_fit_decreasing(histogram, capacity)
    else:
        total_size = groups.agg(F.sum("load")).first()[0]
        runs = bin_packing.even_fit_decreasing(histogram, total_size, n_shards)
    merged_runs = (
        (sum(run.n_items for run in shard_runs), shard_id)
        for shard_id, shard_runs in groupby(runs, attrgetter("bin"))
    )
    counts, shard_ids = np.fromiter(merged_runs, (np.int64, 2)).T
    return np.cumsum(counts), shard_ids.astype(np.int32)
