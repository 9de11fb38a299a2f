"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and then checkpointed, because Spark resamples the range bounds
on every evaluation. Each partition is offset by the total of the preceding partitions, so only one
value per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.workspace import checkpoint_with_metrics

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1


def number_rows(
    frame: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by `order`. The result is stored in that order.

    Tied rows share a partition, so the sort key should be nearly unique to avoid skew.
    """
    sorted_df, n_partitions = _range_partition_and_sort(frame, order)
    partition_offset = _compute_partition_offset(sorted_df, n_partitions, F.count("*"))
    numbered = sorted_df.withColumn(name, partition_offset + F.col("_position") + start)
    return numbered.drop("_partition", "_position")


def with_running_totals(
    frame: DataFrame, order: SortOrder, **exprs: Column
) -> DataFrame:
    """Add a running total column for each named integer expression, including the current row."""
    sorted_df, n_partitions = _range_partition_and_sort(frame, order)
    window = Window.partitionBy("_partition").orderBy("_position")
    running_totals = {
        name: _compute_partition_offset(sorted_df, n_partitions, F.sum(expr))
        + F.sum(expr).over(window)
        for name, expr in exprs.items()
    }
    return sorted_df.withColumns(running_totals).drop("_partition", "_position")


def dense_ids(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Assign consecutive 1-based ids to the distinct values of `key`, ascending with nulls last."""
    return number_rows(frame.select(key).distinct(), [F.asc_nulls_last(key)], name)


def _range_partition_and_sort(
    frame: DataFrame, order: SortOrder
) -> tuple[DataFrame, int]:
    sorted_df = frame.orderBy(*order).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_position": F.monotonically_increasing_id().bitwiseAND(POSITION_MASK),
        }
    )
    checkpointed, metrics = checkpoint_with_metrics(
        sorted_df, last_partition=F.max("_partition")
    )
    return checkpointed, (metrics["last_partition"] or 0) + 1


def _compute_partition_offset(
    sorted_df: DataFrame, n_partitions: int, aggregate: Column
) -> Column:
    if n_partitions == 1:
        return F.lit(0)
    totals = dict(sorted_df.groupBy("_partition").agg(aggregate).collect())
    offsets = accumulate(
        (totals.get(partition_id) or 0 for partition_id in range(n_partitions)),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]")
