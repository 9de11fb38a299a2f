"""Product quantization for compressing integer vectors to a few bytes each.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its codebook. Vectors are dictionary-encoded once, per dimension. A training
round is then one pass of table lookups that does not shuffle the vectors, and each task returns
only per-centroid sums. All arithmetic is on integers, so results do not depend on partitioning.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from patronage.llm import frames
from patronage.llm.kernels import value_dictionaries
from patronage.llm.kernels.matrices import to_matrix
from patronage.llm.vectors import VectorBlocks, is_valid_vector

MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantizer with `codebooks` indexed by subvector, centroid and dimension."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str = "vector",
        n_parts: int = 16,
        n_entries: int = 64,
        n_rounds: int = 2,
    ) -> Self:
        """Train on `vec_id` and the integer vectors in `column`; see `vectors.quantize_vector`.

        Codebooks are initialized from the rows with the smallest ids. They are smaller if there are
        too few rows, and empty if there are none. Each round assigns every subvector to its nearest
        centroid (the first on a tie) and updates each used centroid to its cluster's floored mean.

        Vectors that are null or have a null component are ignored. The rest, including empty ones,
        are zero-padded to the smallest multiple of `n_parts` that fits them all. Null ids sort
        last, equal ids are ordered by vector, and duplicate rows count separately.
        """
        if n_parts < 1 or not 1 <= n_entries <= MAX_CODEBOOK_SIZE:
            raise ValueError(
                f"there must be at least one part, and 1 to {MAX_CODEBOOK_SIZE} entries"
            )
        vectors = df.filter(is_valid_vector(column)).select(
            "vec_id", _to_integer_vector(df, column)
        )
        max_length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        subvector_dims = -(-max_length // n_parts)
        n_dims = n_parts * subvector_dims

        seed_rows = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
            .limit(n_entries)
            .toArrow()
        )
        initial_centroids = to_matrix(seed_rows["vector"], n_dims, np.int64)
        codebooks = initial_centroids.reshape(
            len(seed_rows), n_parts, subvector_dims
        ).swapaxes(0, 1)
        if not n_dims:
            return cls(codebooks)
        build_dictionaries = partial(value_dictionaries.dictionaries_of, n_dims)
        with VectorBlocks(vectors.select("vector"), build_dictionaries) as blocks:
            for _ in range(n_rounds):
                totals = blocks.total(
                    partial(value_dictionaries.assigned_sums, codebooks)
                )
                sums, counts = np.split(totals, [subvector_dims], axis=2)
                means = (sums // np.maximum(counts, 1)).astype(np.int64)
                codebooks = np.where(counts > 0, means, codebooks)
        return cls(codebooks)

    def encode(self, df: DataFrame, column: str = "vector") -> DataFrame:
        """Add each row's `code` (one byte per subvector) and squared reconstruction `error`.

        Existing columns with these names are overwritten, and rows that `fit` would ignore are
        dropped. The job fails if a vector is too long for the codebooks or too large for 64-bit
        errors.
        """
        encode = partial(value_dictionaries.encode, self.codebooks)
        encoded = frames.apply_arrow_kernel(
            encode, value_dictionaries.CODE_TYPE, _to_integer_vector(df, column)
        )
        return frames.with_struct_fields(df.filter(is_valid_vector(column)), encoded)

    def decode(self, df: DataFrame, column: str = "code") -> DataFrame:
        """Add or overwrite `decoded`, the reconstructed vector. Rows with null codes are dropped."""
        decode = partial(value_dictionaries.decode, self.codebooks)
        decoded = frames.apply_arrow_kernel(decode, "array<bigint>", column)
        return df.filter(F.isnotnull(column)).withColumn("decoded", decoded)


def _to_integer_vector(df: DataFrame, column: str) -> Column:
    if not isinstance(df.schema[column].dataType.elementType, IntegralType):
        raise TypeError(f"{column} must hold integers; scale it with vectors.floored")
    return F.col(column).cast("array<bigint>").alias("vector")
