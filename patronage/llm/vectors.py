"""Shared helpers for embedding operators: validation, quantization and block-wise aggregation."""

import pickle
from collections.abc import Callable
from functools import partial
from math import ceil
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.kernels.matrices import PACKED_SCHEMA, add_each, pack_each
from patronage.workspace import checkpoint_compact

# Number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def quantize_vector(vector: Column | str, scale: int, shift: int = 0) -> Column:
    """Quantize each component `x` to `floor(scale * x) + shift`; invalid vectors become null.

    The job fails if a scaled component is too large for a double to hold as an exact integer.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        range_error = F.raise_error(
            F.format_string("the component %s is too large to scale", x)
        )
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled) + shift).otherwise(
            range_error
        )

    return F.when(is_valid_vector(vector), F.transform(vector, quantize))


class VectorBlocks:
    """Vector batches preprocessed once for reuse across passes. Use as a context manager.

    Blocks are cached on top of a reliable checkpoint, from which lost blocks are reloaded.
    """

    def __init__(self, vectors: DataFrame, prepare_batch: Callable[[pa.Array], Any]):
        packed_df = vectors.mapInArrow(partial(pack_each, prepare_batch), PACKED_SCHEMA)
        self._packed = checkpoint_compact(packed_df)
        self._n_tasks = self._packed.rdd.getNumPartitions()

    def __enter__(self) -> Self:
        self._packed.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._packed.unpersist()

    def total(self, map_block: Callable[[Any], np.ndarray]) -> np.ndarray:
        """Map each block to a fixed-shape array and sum by tree aggregation; return 0 if empty."""
        partial_sums = self._packed.mapInArrow(
            partial(add_each, map_block), PACKED_SCHEMA
        )
        n_partitions = self._n_tasks
        while n_partitions > FAN_IN:
            n_partitions = ceil(n_partitions / FAN_IN)
            repartitioned_df = partial_sums.repartition(n_partitions)
            partial_sums = repartitioned_df.mapInArrow(
                partial(add_each, np.asarray), PACKED_SCHEMA
            )
        return sum(pickle.loads(row.packed) for row in partial_sums.collect())
