"""Truncated singular value decomposition (SVD) of the mean-imputed rating matrix.

Missing ratings are imputed with the item mean, and each user's mean is subtracted from their whole
row. The result is dense but is never materialized, since it equals the sparse residuals plus two
outer products. Its leading singular vectors are computed by thick-restart block Lanczos iteration.
Both sides stay in `CellBlocks`, and each iteration collects only the inner products of a few
hundred basis vectors. User vectors are never shuffled: an iteration shuffles one vector in each
direction per item per user block.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import ZERO_TOLERANCE, dot, total
from patronage.kernels import subspace
from patronage.kernels.subspace import MultiplyStep
from patronage.models import matrix
from patronage.models.cell_blocks import OTHER_SIDE, CellBlocks, FoldedCells
from patronage.models.factorization import FACTORS, FactorModel
from patronage.operators.lookup import Lookup
from patronage.parallel import run_concurrently
from patronage.sources.schemas import to_ddl
from patronage.sources.tables import create_small_table
from patronage.workspace import checkpoint_with_metrics

MAX_RANK = 20
# Maximum cells per block. Fewer blocks mean fewer copies of each item vector to shuffle.
BLOCK_CELLS = 1_000_000
# Maximum users or items referenced by one block. Each item stores twelve values per basis vector.
BLOCK_IDS = 200_000
# Basis vectors added per iteration and the maximum retained on restart, as multiples of the rank.
PROBES, KEPT = 2, 10
# A singular vector converges once its residual is within this fraction of its squared value.
TOLERANCE = 1e-8
MAX_STEPS = 200

# Rounding error keeps residuals from falling below this fraction of the sums being subtracted.
_ROUNDING_TOLERANCE = 1e-13
# Drop a unit vector if its component orthogonal to the others has a squared norm below this.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LowRankModel:
    """Truncated SVD model. The first `k + 1` factors in `vectors` give the rank-`k` predictions.

    `kept_shares` holds the fraction of the matrix's sum of squares retained at each rank, starting
    from 1. Its entries are None if the sum of squares is effectively zero.
    """

    vectors: FactorModel
    kept_shares: list[float | None]

    @classmethod
    def fit(
        cls, cells: DataFrame, max_rank: int = MAX_RANK, block_cells: int = BLOCK_CELLS
    ) -> Self:
        """Fit all ranks up to `max_rank`, capped by the matrix size. Scans `cells` repeatedly."""
        spark = cells.sparkSession
        imputed = _ImputedMatrix(cells)
        rank = min(max_rank, imputed.users.n_rows, imputed.items.n_rows)
        if rank < 1:
            return cls(
                FactorModel(
                    *(create_small_table(spark, [], FACTORS) for _ in OTHER_SIDE)
                ),
                [],
            )

        folded = FoldedCells(
            imputed.residuals, None, min(block_cells, imputed.most_block_cells())
        )
        blocks = CellBlocks(
            folded, partial(imputed.with_start, PROBES * rank), summed="user"
        )
        try:
            eigenvalues, terms = _solve_truncated_svd(blocks, imputed, rank)
            blocks.change("item", partial(subspace.item_factors, rank))
            blocks.update("user", MultiplyStep("probe", "scores"))
            blocks.change("user", partial(subspace.user_factors, imputed.level, terms))
            factor_tables = run_concurrently(
                spark,
                *(partial(blocks.table, side, to_ddl(FACTORS)) for side in OTHER_SIDE),
            )
        finally:
            blocks.release()
        cumulative_squares = np.cumsum(eigenvalues.clip(0)).tolist()
        total_squares = imputed.sum_of_squares
        retained_ratios = [
            (
                min(squares / total_squares, 1.0)
                if total_squares >= ZERO_TOLERANCE
                else None
            )
            for squares in cumulative_squares
        ]
        return cls(FactorModel(*factor_tables), retained_ratios)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score each pair at every rank `n_factors`. Unseen ids get a null `prediction`."""
        ranks = F.lit(list(range(1, len(self.kept_shares) + 1))).cast("array<int>")
        truncated_factors = (
            F.slice(f"{side}_factors", 1, F.col("n_factors") + 1) for side in OTHER_SIDE
        )
        scored = self.vectors.score(pairs).withColumn("n_factors", F.explode(ranks))
        return scored.select(
            *pairs.columns, "n_factors", dot(*truncated_factors).alias("prediction")
        )


class _ImputedMatrix:
    """The imputed matrix, represented as sparse `residuals` plus item means minus user means.

    Means are centred on the global `level`, which leaves every entry unchanged and avoids
    catastrophic cancellation.
    """

    def __init__(self, cells: DataFrame):
        item_means = cells.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
        self.users, self.items = run_concurrently(
            cells.sparkSession,
            lambda: Lookup(matrix.user_means(cells).drop("n_rated"), "user_id"),
            lambda: Lookup(item_means, "item_id"),
        )
        n_users = self.users.n_rows
        n_items = self.items.n_rows
        self.level, item_variance = _mean_and_variance(self.items.table, "item_mean")
        avg_user_mean, user_variance = _mean_and_variance(self.users.table, "user_mean")
        mean_offset = avg_user_mean - self.level
        offset_sum = n_users * mean_offset
        offset_squares = n_users * (user_variance + mean_offset**2)
        self.coupling = np.array(
            [[n_users, -offset_sum, 0], [-offset_sum, offset_squares, -1], [0, -1, 0]]
        )

        joined = self.items.join(self.users.join(cells), skewed_like=cells)
        residual = F.col("rating")
        imputed_value = F.col("item_mean") - F.col("user_mean")
        self.residuals, metrics = checkpoint_with_metrics(
            joined.selectExpr(
                *matrix.CELL_KEY, "rating - item_mean rating", "item_mean", "user_mean"
            ),
            n_cells=F.count("*"),
            squares=total(residual * residual),
            cross=total(residual * imputed_value),
        )
        self.magnitude = metrics["squares"] + n_items * (
            n_users * item_variance + offset_squares
        )
        self.sum_of_squares = self.magnitude + 2 * metrics["cross"]
        self.n_cells = metrics["n_cells"]

    def most_block_cells(self) -> int:
        """Return the maximum cells per user block that keeps both sides within `BLOCK_IDS`."""
        if self.items.n_rows > BLOCK_IDS:
            return BLOCK_IDS
        return BLOCK_IDS * self.n_cells // self.users.n_rows

    def with_start(self, n_probes: int, side: str, entities: DataFrame) -> DataFrame:
        """Add the initial state: means for users, or terms and random probe vectors for items."""
        if side == "user":
            return entities.join(
                self.users.table.toDF("entity_id", "user_mean"), "entity_id"
            )
        weighted_residual_sum = F.sum(
            F.col("rating") * (F.col("user_mean") - self.level)
        )
        terms = F.array(
            F.max("item_mean") - self.level, F.lit(1.0), weighted_residual_sum
        ).alias("terms")
        item_terms = self.residuals.groupBy(F.col("item_id").alias("entity_id")).agg(
            terms
        )
        probe_expr = f"transform(sequence(1, {n_probes}), n -> xxhash64(entity_id, n) / {2.0**63}D)"
        return entities.join(item_terms, "entity_id").withColumn(
            "probe", F.expr(probe_expr)
        )


def _mean_and_variance(df: DataFrame, column: str) -> tuple[float, ...]:
    return tuple(
        value or 0.0 for value in df.agg(F.avg(column), F.var_pop(column)).first()
    )


def _solve_truncated_svd(
    blocks: CellBlocks, imputed: _ImputedMatrix, rank: int
) -> tuple[np.ndarray, ...]:
    """Return the squared singular values and their vectors' inner products with the item terms."""
    eigenvalues = np.zeros(0)
    for _ in range(MAX_STEPS):
        blocks.update("user", MultiplyStep("probe", "scores"))
        blocks.add_up(subspace.BackProjectionStep())
        products = blocks.total(subspace.inner_products, "item")["item"]
        gram, sparse, terms = np.hsplit(products, [len(products), 2 * len(products)])
        # The current probe vectors are the residuals of the previous iteration's estimates.
        residual_norms = np.sqrt(gram.diagonal()[len(eigenvalues) :][:rank])
        thresholds = (
            TOLERANCE * eigenvalues[:rank] + _ROUNDING_TOLERANCE * imputed.magnitude
        )
        has_converged = len(eigenvalues) > 0 and (residual_norms <= thresholds).all()

        eigenvalues, rotation = _rayleigh_ritz(
            gram, sparse + terms @ imputed.coupling @ terms.T
        )
        eigenvalues = eigenvalues[: KEPT * rank]
        rotation = rotation[:, : KEPT * rank]
        coupled_terms = imputed.coupling @ terms.T @ rotation
        blocks.change(
            "item",
            partial(
                subspace.restart, rotation, eigenvalues, coupled_terms, PROBES * rank
            ),
        )
        if has_converged:
            return eigenvalues[:rank], rotation.T[:rank] @ terms
    raise RuntimeError(f"the singular vectors did not converge in {MAX_STEPS} steps")


def _rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz to vectors that may be non-orthogonal or linearly dependent."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    gram_values, gram_vectors = np.linalg.eigh(gram / norms / norms[:, None])
    is_independent = gram_values > _LINEAR_DEPENDENCE_TOLERANCE
    orthonormal = (
        gram_vectors[:, is_independent]
        / np.sqrt(gram_values[is_independent])
        / norms[:, None]
    )
    eigenvalues, rotation = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    return eigenvalues[::-1], orthonormal @ rotation[:, ::-1]
