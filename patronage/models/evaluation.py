"""Evaluate recommenders on held-out ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import desc_rounded, snap_to_zero
from patronage.models.alternation import MAX_PASSES
from patronage.models.factorization import FactorModel
from patronage.models.matrix import CELL_KEY
from patronage.models.neighbors import MEASURES
from patronage.models.popularity import PopularityModel
from patronage.models.settings import Setting
from patronage.models.splits import Split
from patronage.models.tuning import fit_best
from patronage.models.user_based import NeighborModel
from patronage.operators.top_matches import StageRecorder, unrecorded
from patronage.parallel import run_concurrently

POPULAR = "popular"
USER_BASED = tuple(f"ubcf_{measure}" for measure in MEASURES)
FACTORIZATION = "factorization"
ALL_MODELS = (POPULAR, *USER_BASED, FACTORIZATION)
_USER_BASED_NAME_EXPR = "'ubcf_' || measure AS model"

METRICS = {
    "rmse": "sqrt(avg(pow(prediction - rating, 2)))",
    "mse": "avg(pow(prediction - rating, 2))",
    "mae": "avg(abs(prediction - rating))",
    "bias": "avg(prediction - rating)",
}
DEFAULT_METRICS = ("rmse", "mse", "mae")


def predict_popular(split: Split) -> DataFrame:
    """Predict held-out ratings with the popularity model, adding its name as `model`."""
    model = PopularityModel.fit(split.role("train"))
    predictions = model.predict(split.role("unknown"), split.role("known"))
    return predictions.select(F.lit(POPULAR).alias("model"), *CELL_KEY, "prediction")


def predict_user_based(
    split: Split,
    model: NeighborModel | None = None,
    recorder: StageRecorder = unrecorded,
) -> DataFrame:
    """Predict held-out ratings with the three neighbourhood models.

    Test users are never used as neighbours. To make the search resumable, pass a persisted `model`
    fitted on the training ratings and a `recorder`.
    """
    model = model or NeighborModel.fit(split.role("train"))
    predictions = model.predict(split.role("unknown"), split.role("known"), recorder)
    return predictions.selectExpr(_USER_BASED_NAME_EXPR, *CELL_KEY, "prediction")


def fit_factorized(
    split: Split, hyperparams: Setting | None = None, max_passes: int = MAX_PASSES
) -> FactorModel:
    """Fit a matrix factorization model, tuning it unless `hyperparams` are given.

    The model cannot score unseen users, so it also trains on the test users' known ratings.
    """
    train_ratings = split.role("train", "known")
    if hyperparams:
        return FactorModel.fit(train_ratings, hyperparams, max_passes=max_passes)
    return fit_best(train_ratings, max_passes=max_passes)[1]


def predict_factorized(
    split: Split, hyperparams: Setting | None = None, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit a model with `fit_factorized` and predict the held-out ratings."""
    return predict_with_model(fit_factorized(split, hyperparams, max_passes), split)


def predict_with_model(model: FactorModel, split: Split) -> DataFrame:
    """Predict held-out ratings with a fitted factorization model."""
    predictions = model.predict(split.role("unknown"))
    return predictions.select(
        F.lit(FACTORIZATION).alias("model"), *CELL_KEY, "prediction"
    )


def compute_accuracy(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> DataFrame:
    """Compute error metrics against `rating` over the `n_scored` rows that have a `prediction`."""
    return scored.groupBy(*group_by).agg(
        F.count("rating").alias("n_truth"),
        F.count("prediction").alias("n_scored"),
        *(snap_to_zero(F.expr(METRICS[name])).alias(name) for name in metrics),
    )


def cross_join_labels(df: DataFrame, **labels: Sequence) -> DataFrame:
    """Cross join `df` with every combination of a few fixed labels, such as model names."""
    for name, values in labels.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def join_ground_truth(
    ground_truth: DataFrame, predictions: DataFrame, **labels: Sequence
) -> DataFrame:
    """Repeat the ground truth for each label combination and left join the predictions."""
    return cross_join_labels(ground_truth, **labels).join(
        predictions, [*labels, *CELL_KEY], "left"
    )


def build_accuracy_table(scored: DataFrame, **labels: Sequence) -> DataFrame:
    """Run `compute_accuracy` for every label combination, including those with no test rows."""
    placeholders = cross_join_labels(scored.sparkSession.range(1).drop("id"), **labels)
    return compute_accuracy(
        scored.unionByName(placeholders, allowMissingColumns=True), list(labels)
    )


def compare_predictions(
    split: Split, predictions: DataFrame, **labels: Sequence
) -> DataFrame:
    """Compute the accuracy of each label's predictions on the same held-out ratings."""
    return build_accuracy_table(
        join_ground_truth(split.role("unknown"), predictions, **labels), **labels
    )


def rank_unrated(ratings: DataFrame) -> DataFrame:
    """Rank each user's unrated items as `offer_rank`, per popularity and neighbourhood model."""
    popular, user_based = run_concurrently(
        ratings.sparkSession,
        lambda: PopularityModel.fit(ratings).recommend(ratings),
        lambda: NeighborModel.fit(ratings).predict_unrated(),
    )
    predictions = popular.select(
        F.lit(POPULAR).alias("model"), *CELL_KEY, "prediction"
    ).unionByName(user_based.selectExpr(_USER_BASED_NAME_EXPR, *CELL_KEY, "prediction"))
    rank_window = Window.partitionBy("model", "user_id").orderBy(
        desc_rounded("prediction"), "item_id"
    )
    return predictions.withColumn("offer_rank", F.row_number().over(rank_window))


def compute_offer_uptake(offers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Compute offer take rates per model and `offer_rank`. Keys in `accepted` must be distinct."""
    outcomes = offers.join(
        accepted.withColumn("is_taken", F.lit(True)), accepted.columns, "left"
    )
    counts = outcomes.groupBy("model", "offer_rank").agg(
        F.count("*").alias("n_offers"), F.count("is_taken").alias("n_taken")
    )
    return counts.withColumn("take_rate", F.col("n_taken") / F.col("n_offers"))
