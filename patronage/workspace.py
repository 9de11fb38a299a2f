"""Checkpointing helpers and output locations for jobs.

All data is written to storage shared by all executors, so losing an executor loses no data.
"""

import re
import tempfile
from math import ceil
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

_ROW_OVERHEAD_BYTES = 16
_WORD_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    n_rows: int
    n_bytes: int


_CHECKPOINT_SIZES: WeakKeyDictionary[DataFrame, TableSize | None] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="patronage-")
        )
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's subfolder of `output_dir`, defaulting to a unique path in the shared folder."""
    base_dir = output_dir or f"{shared_folder(spark)}/output-{uuid4().hex}"
    return f"{base_dir}/{name}"


def pin(df: DataFrame, keep_shuffles: bool = False) -> DataFrame:
    """Materialize `df` once as a reliable checkpoint, for reuse and to truncate its lineage.

    Upstream shuffle files are cleaned up immediately instead of waiting for garbage collection.
    Set `keep_shuffles` to retain them for other consumers.
    """
    if df in _CHECKPOINT_SIZES:
        return df
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if not keep_shuffles:
        df.rdd.cleanShuffleDependencies()
    _CHECKPOINT_SIZES[checkpointed_df] = None
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute whole-table aggregates in the same pass."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    if df in _CHECKPOINT_SIZES:
        return df, df.agg(*metric_columns).first().asDict()
    observation = Observation()
    return pin(df.observe(observation, *metric_columns)), observation.get


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, TableSize]:
    """Checkpoint `df`, estimate its size and coalesce it to a matching number of partitions.

    As with a file scan, the number of read tasks depends on size. Partition order is not preserved.
    """
    if size := _CHECKPOINT_SIZES.get(df):
        return df, size
    field_sizes = (
        _byte_size_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    row_bytes = F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes]))
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
    )
    spark = df.sparkSession
    size = TableSize(metrics["n_rows"], metrics["n_bytes"] or 0)
    n_splits = ceil(
        size.n_bytes / get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    coalesced_df = checkpointed_df.coalesce(
        max(n_splits, spark.sparkContext.defaultParallelism)
    )
    _CHECKPOINT_SIZES[coalesced_df] = size
    return coalesced_df, size


def checkpoint_compact(df: DataFrame) -> DataFrame:
    """Checkpoint and coalesce `df` using `checkpoint_with_size`, returning only the DataFrame."""
    return checkpoint_with_size(df)[0]


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting from the session configuration, in bytes."""
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of `expr` in bytes.

    SQL text reaches the JVM in a single call, whereas the Column API needs one per operator.
    """
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({expr})"
        case StructType():
            field_sizes = (
                _byte_size_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
                for f in data_type
            )
            return " + ".join([f"{2 * _WORD_BYTES}L", *field_sizes])
        case ArrayType(elementType=element_type) if "each" not in (
            fixed_size := _byte_size_sql("each", element_type)
        ):
            payload_size = f"bigint(array_size({expr})) * ({fixed_size})"
        case ArrayType(elementType=element_type):
            payload_size = f"aggregate({expr}, 0L, (n, each) -> n + {_byte_size_sql('each', element_type)})"
        case _:
            return str(_WORD_BYTES)
    return f"coalesce({payload_size}, 0) + {_WORD_BYTES}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
