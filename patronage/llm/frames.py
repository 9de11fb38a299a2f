"""Column expressions and DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil, log
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.kernels import key_blocks
from patronage.llm.kernels.memory import Batches, release_memory, releasing_memory
from patronage.operators.lookup import KeySample, Lookup
from patronage.parallel import get_shuffle_partitions
from patronage.session import DEFAULT_SETTINGS

# Maximum number of 64-bit words in a `PrefilteredJoin` bitmap, so it can always be broadcast.
SIEVE_WORDS = 1 << 20
# Maximum number of blocks that a task partitions its buffered keys into.
MAX_FAN_OUT = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> bool:
    """Cap the size of Arrow batches sent to Python, unless the session already has a limit.

    Call this at job startup; operators never modify their session. Returns True if it set the limit.
    """
    if is_unset := spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, DEFAULT_SETTINGS[_BATCH_SETTING])
    return is_unset


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` for the duration of a `with` block."""
    was_unset = limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_SETTING)


def broadcast_by_value(spark: SparkSession, kernel: object) -> Broadcast:
    """Broadcast a kernel object pickled by value, so workers don't need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(kernel))


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def fingerprint(content: Column) -> Column:
    """Return a 16-byte content hash, wide enough to avoid collisions at any corpus size."""
    return F.coalesce(F.unhex(F.substring(F.sha2(content, 256), 1, 32)), F.lit(b""))


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply `kernel` to the input columns as an Arrow UDF."""

    def compute(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return F.arrow_udf(compute, return_type)(*inputs)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = uuid4().hex
    return _expand_struct(df.withColumn(temp_col, fields), temp_col)


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row(wrapped_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Restore the columns nested by `wrap_row` and add `extra_cols`, replacing same-named ones."""
    temp_col = uuid4().hex
    return _expand_struct(
        wrapped_df.select("row.*", F.struct(*extra_cols).alias(temp_col)), temp_col
    )


def replace_fields(wrapped_df: DataFrame, **values: Column) -> DataFrame:
    """Restore the columns nested by `wrap_row` in order, overwriting those named in `values`."""
    row = F.col("row")
    for name, value in values.items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")


def _expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return (
        df.drop(*fields)
        .select("*", *(F.col(struct_col)[f].alias(f) for f in fields))
        .drop(struct_col)
    )


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream many small groups through a kernel, avoiding the overhead of one call per group."""
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        releasing_memory(kernel), schema
    )


def map_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[Batches], Iterable[key_blocks.Entries]],
    n_entries: float,
    build_result: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle entries by key and call `build_result` on those that share a key.

    Roughly `n_entries` keys are partitioned into buckets of bounded size. Rows are sorted by `owner`
    first, so a retried task packs the same blocks. Large bucket counts use a multi-stage shuffle
    to avoid blocks that hold only one or two entries.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession) + int(
        n_entries / key_blocks.ENTRIES_PER_BATCH
    )
    first_span, *spans = compute_bucket_spans(n_buckets)

    @releasing_memory
    def pack_blocks(batches: Batches) -> Batches:
        return key_blocks.pack(extract_entries(batches), n_buckets, first_span)

    def match_keys(blocks: pa.Table) -> pa.Table:
        result = build_result(*key_blocks.find_shared_entries(blocks))
        release_memory()
        return result

    blocks_df = df.sortWithinPartitions("owner").mapInArrow(
        pack_blocks, key_blocks.BLOCK_SCHEMA
    )
    for span in spans:
        refine = partial(key_blocks.refine, span=span)
        blocks_df = map_groups(blocks_df, "bucket", refine, key_blocks.BLOCK_SCHEMA)
    return blocks_df.groupBy("bucket").applyInArrow(match_keys, schema)


def compute_bucket_spans(n_buckets: int) -> list[int]:
    """Return the buckets per block for each shuffle stage, keeping fan-out within `MAX_FAN_OUT`."""
    n_shuffles = max(ceil(log(n_buckets, MAX_FAN_OUT)), 1)
    return [
        ceil(n_buckets ** (1 / n_shuffles)) ** level
        for level in reversed(range(n_shuffles))
    ]


class PrefilteredJoin:
    """Joins long documents to a table that matches few of them, prefiltering to reduce the shuffle.

    A table too large to broadcast has its join keys hashed into a bitmap of bounded size. Only rows
    whose bit is set are shuffled, so this degrades to a regular join as the bitmap fills up.
    """

    def __init__(
        self, lookup_df: DataFrame, *keys: str, skewed_like: DataFrame | None = None
    ):
        self.lookup = Lookup(lookup_df, *keys)
        self.skewed_like = (
            None if skewed_like is None else KeySample(skewed_like.select(*keys))
        )

    def inner(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the lookup table, appending the table's non-key columns."""
        return self.lookup.join(self._sift(df, "semi"), "inner", self.skewed_like)

    def left(self, df: DataFrame) -> DataFrame:
        """Left join `df` to the lookup table, appending the table's non-key columns or nulls."""
        joined_df = self.lookup.join(self._sift(df, "semi"), "left", self.skewed_like)
        if self.lookup.is_small:
            return joined_df
        return joined_df.unionByName(self._sift(df, "anti"), allowMissingColumns=True)

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        if self.lookup.is_small:
            return df
        key_hash = F.xxhash64(*self.lookup.keys)
        word_index = F.pmod(F.shiftright(key_hash, 6), SIEVE_WORDS)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        bitmap_df = self.lookup.table.select(
            word_index.alias("_word"), bit_mask.alias("_bits")
        )
        if self.lookup.n_rows > SIEVE_WORDS:
            bitmap_df = bitmap_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
        is_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(bitmap_df), is_set, how)
