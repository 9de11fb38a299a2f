"""Running a NumPy step over matching blocks of two tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.kernels.tiles import SIDES, Kernel, run_tile


def repartition_round_robin(rows: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Partition by a key of consecutive integers, which go to the tasks in turn.

    Hashing would give some tasks several keys and others none, and adaptive execution would merge
    tasks that hold few bytes but much work.
    """
    return rows.repartitionById(n_tasks, key)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_tasks: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Call `kernel` with both sides' rows for each `key` that both have, dealt out to `n_tasks`.

    The sides meet in one group, whose results can leave the worker one by one; a cogroup has to
    return them all at once. Columns of `schema` that a result lacks are null there.
    """
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run_tile(kernel, arrow_schema, batches)

    lefts, rights = (
        rows.select(key, F.struct("*").alias(side))
        for side, rows in zip(SIDES, (left, right))
    )
    both = repartition_round_robin(
        lefts.unionByName(rights, allowMissingColumns=True), key, n_tasks
    )
    return both.groupBy(key).applyInArrow(apply, columns)
