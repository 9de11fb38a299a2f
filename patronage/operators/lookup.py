"""Join large, skewed fact tables to a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.parallel import get_shuffle_partitions, run_concurrently
from patronage.workspace import get_conf_bytes, checkpoint_compact, checkpoint_with_size

# Hot key detection samples this fraction of the facts, then downsamples to this many rows per
# shuffle partition. These only affect partitioning, not results.
HOT_KEY_SAMPLE, HOT_KEY_ROWS = 0.05, 100
# A stream's key counts are not known in advance, so every key gets this many salts.
STREAM_SALTS = 8

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


class KeySample:
    """A lazily computed sample of a fact table, shared across joins for hot key detection."""

    def __init__(self, facts: DataFrame):
        self._facts = facts

    @cached_property
    def rows(self) -> DataFrame:
        """The checkpointed sample."""
        return checkpoint_compact(self._facts.sample(HOT_KEY_SAMPLE, seed=0))


Skew = DataFrame | KeySample | None


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to fact tables on `keys`.

    A table within `spark.sql.autoBroadcastJoinThreshold` is broadcast to avoid shuffling the facts.
    Otherwise a shuffle join is used, and each key with more than one partition's share of the facts
    is salted in proportion to its frequency. Adaptive query execution alone is not enough: it does
    not split a skewed join that shares a stage with an aggregation or another join.

    Join keys need not be unique. With `null_safe`, null keys match each other.
    """

    def __init__(self, table: DataFrame, *keys: str, null_safe: bool = False):
        self.table, size = checkpoint_with_size(table)
        self.n_rows: int = size.n_rows
        self.is_small = size.n_bytes <= get_conf_bytes(
            table.sparkSession, _BROADCAST_THRESHOLD_KEY
        )
        self.keys = keys
        self.null_safe = null_safe

    def join(
        self, facts: DataFrame, how: str = "inner", skewed_like: Skew = None
    ) -> DataFrame:
        """Join `facts` to the table, returning the fact columns and then the non-key lookup columns.

        `how` is inner, left, semi or anti. If `facts` is expensive to compute, pass a cheaper
        DataFrame with the same hot keys as `skewed_like`.
        """
        if self.is_small:
            return self.join_even(facts, how)
        if facts.isStreaming:
            n_salts = F.lit(STREAM_SALTS)
            facts, table = (
                side.withColumn("_salts", n_salts) for side in (facts, self.table)
            )
        else:
            skew_source = facts if skewed_like is None else skewed_like
            sample = (
                skew_source
                if isinstance(skew_source, KeySample)
                else KeySample(skew_source.select(*self.keys))
            )
            hot_keys = _find_hot_keys(sample.rows, self.keys)
            if hot_keys is None:
                return self.join_even(facts, how)
            facts, table = (
                _with_salt_counts(side, self.keys, hot_keys)
                for side in (facts, self.table)
            )
        # Salting by source partition id also spreads duplicate rows and is stable across task retries.
        facts = facts.selectExpr("*", "spark_partition_id() % _salts AS _salt").drop(
            "_salts"
        )
        table = table.selectExpr("*", "explode(sequence(0, _salts - 1)) AS _salt").drop(
            "_salts"
        )
        return self._match(facts, table, (*self.keys, "_salt"), how).drop("_salt")

    def join_even(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join without sampling or salting, for facts known to have no hot keys."""
        table = F.broadcast(self.table) if self.is_small else self.table
        return self._match(facts, table, self.keys, how)

    def keep(self, facts: DataFrame) -> DataFrame:
        """Semi-join `facts` to the table, preserving duplicate fact rows."""
        return self.join(facts, "semi")

    def _match(
        self, facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        key_aliases = {key: f"_table_{key}" for key in keys}
        equality_op = "<=>" if self.null_safe else "="
        condition = " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
        joined = facts.join(
            table.withColumnsRenamed(key_aliases), F.expr(condition), how
        )
        return joined.drop(*key_aliases.values())


def join_all(key: str, first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Inner-join several DataFrames on `key`, handling skew in any of them."""
    lookups = run_concurrently(
        first_df.sparkSession, *(partial(Lookup, df, key) for df in other_dfs)
    )
    joined = first_df
    accumulated_keys = first_df.select(key)
    for lookup in lookups:
        joined = lookup.join(joined, skewed_like=accumulated_keys)
        accumulated_keys = accumulated_keys.union(lookup.table.select(key))
    return joined


def left_join_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on `key`, where `right` may have many rows per key and be heavily skewed.

    An outer join can neither broadcast its preserved side nor split a hot key on the other side,
    so this runs an inner join and unions it with the unmatched left rows.
    """
    left_lookup, right_keys = run_concurrently(
        left.sparkSession,
        lambda: Lookup(left, key),
        lambda: Lookup(right.select(key).distinct(), key),
    )
    unmatched = right_keys.join(left_lookup.table, "anti")
    return unmatched.unionByName(left_lookup.join(right), allowMissingColumns=True)


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Suffix overlapping column names with `_x` in `left` and `_y` in `right`."""
    overlapping_cols = [name for name in left.columns if name in right.columns]
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols}),
        right.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols}),
    )


def _find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each key that exceeds one partition's share, or None.

    Keys are counted in a bounded sample, and there are always fewer hot keys than partitions.
    """
    n_partitions = get_shuffle_partitions(sample.sparkSession)
    checkpointed, size = checkpoint_with_size(sample)
    fraction = min(1.0, HOT_KEY_ROWS * n_partitions / max(size.n_rows, 1))
    sampled_hashes = (
        checkpointed.sample(fraction, seed=1).select(F.xxhash64(*keys)).toArrow()[0]
    )
    hashes, counts = np.unique(sampled_hashes.to_numpy(), return_counts=True)
    n_salts = np.ceil(counts * n_partitions / max(len(sampled_hashes), 1)).astype(
        np.int32
    )
    hot_keys = pa.table({"_key_hash": hashes, "_salts": n_salts}).filter(n_salts > 1)
    return sample.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    joined = hashed.join(F.broadcast(hot_keys), "_key_hash", "left")
    return joined.drop("_key_hash").fillna({"_salts": 1})
