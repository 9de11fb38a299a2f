"""Matrix factorization with periodic checkpoints, so interrupted training can be resumed."""

import logging
from math import sqrt

from pyspark.sql import DataFrame

from patronage.models.alternation import Alternation
from patronage.models.factorization import FACTORS, FactorModel
from patronage.models.settings import Setting
from patronage.sources import provenance
from patronage.sources.batch_store import BatchStore, Table
from patronage.sources.tables import create_small_table

logger = logging.getLogger(__name__)

USER_VECTORS = Table("user_vectors", FACTORS)
ITEM_VECTORS = Table("item_vectors", FACTORS)
PROGRESS = Table(
    "progress",
    {
        "pass_no": "int",
        "n_ratings": "bigint",
        "train_rmse": "double",
        "penalty": "double",
        "objective": "double",
    },
)


def train_with_checkpoints(
    ratings: DataFrame,
    setting: Setting,
    store: BatchStore,
    until_pass: int,
    checkpoint_interval: int = 5,
) -> FactorModel:
    """Train through `until_pass`, resuming from the latest checkpoint in `store`.

    Every pass is logged. The factor vectors and `PROGRESS` rows are committed together every
    `checkpoint_interval` passes and after the final pass. A resumed run gives the same results as
    an uninterrupted one. Resuming fails if `ratings` or `setting` differ from the checkpointed run.
    """
    input_rows = ratings.selectExpr("user_id", "item_id", "float(rating)")
    input_fingerprint = provenance.fingerprint(
        provenance.fingerprint_rows(input_rows), setting
    )
    provenance.record_or_verify_inputs(store.spark, store.folder, input_fingerprint)
    completed_passes = max(store.last_batch(), 0)
    checkpoint = _load_checkpoint_model(store)
    if completed_passes >= until_pass:
        return checkpoint

    initial_factors = (
        {"user": checkpoint.users, "item": checkpoint.items}
        if completed_passes
        else None
    )
    with Alternation(
        ratings, [setting], start=initial_factors, n_passes=completed_passes
    ) as trainer:
        n_ratings, pending_progress = trainer.folded.n_cells, []
        for pass_no in range(completed_passes + 1, until_pass + 1) if n_ratings else ():
            loss = trainer.run_pass()
            rmse = sqrt(loss.squared_error / n_ratings)
            logger.info(
                "pass %d: rmse %.6f, objective %.6f", pass_no, rmse, loss.objective
            )
            pending_progress.append(
                (pass_no, n_ratings, rmse, loss.penalty, loss.objective)
            )
            if pass_no % checkpoint_interval == 0 or pass_no == until_pass:
                model = FactorModel.of(trainer)
                progress = create_small_table(
                    store.spark, pending_progress, PROGRESS.columns
                ).coalesce(1)
                vectors = {USER_VECTORS: model.users, ITEM_VECTORS: model.items}
                store.commit(pass_no, {PROGRESS: progress}, replacements=vectors)
                pending_progress = []
    return _load_checkpoint_model(store)


def _load_checkpoint_model(store: BatchStore) -> FactorModel:
    return FactorModel(store.read(USER_VECTORS), store.read(ITEM_VECTORS))
