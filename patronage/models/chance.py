"""Similarity between random user pairs, as a baseline for nearest-neighbour similarities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import COMPARISON_DECIMALS
from patronage.models import splits
from patronage.models.evaluation import cross_join_labels
from patronage.models.neighbors import MEASURES, compute_pair_similarities
from patronage.models.profiles import Profiles

# Keeps the standard error of the mean below 0.005 even if only 10% of pairs have a similarity.
SAMPLED_PAIRS = 400_000
PERCENTILES = (5, 25, 50, 75, 95)


def compute_similarity_baselines(
    ratings: DataFrame, sample_size: int = SAMPLED_PAIRS
) -> DataFrame:
    """Compute each measure's distribution and the fraction of user pairs where it is defined.

    Statistics are estimated from `sample_size` random pairs, and are exact if that covers them all.
    """
    users = splits.with_random_rank(
        ratings.select("user_id").distinct(), ["user_id"], splits.USER_SEED
    )
    n_users = users.count()
    n_pairs = n_users * (n_users - 1) // 2
    pairs = _sample_pairs(users, n_users, n_pairs, min(n_pairs, sample_size))
    scores = compute_pair_similarities(pairs, Profiles.of(ratings), MEASURES)
    scores = scores.unpivot("user_id", list(MEASURES), "measure", "score")
    placeholders = cross_join_labels(
        ratings.sparkSession.range(1).drop("id"), measure=MEASURES
    )
    percentile_template = (
        "percentile_disc({0} / 100) WITHIN GROUP (ORDER BY score) AS p{0:02d}"
    )
    return (
        scores.withColumn("score", F.round("score", COMPARISON_DECIMALS))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            F.lit(n_pairs).cast("long").alias("n_pairs"),
            F.try_divide(F.count("score"), F.count("user_id")).alias("defined_share"),
            F.avg("score").alias("mean_similarity"),
            *(F.expr(percentile_template.format(pct)) for pct in PERCENTILES),
        )
    )


def _sample_pairs(
    users: DataFrame, n_users: int, n_pairs: int, sample_size: int
) -> DataFrame:
    """Draw a stratified sample of user pairs without replacement.

    Pairs are indexed by their circular distance in the random user order. One index is drawn from
    each of `sample_size` evenly sized strata, so no pair is repeated.
    """
    base_size, remainder = divmod(n_pairs, max(sample_size, 1))
    stratum_start = f"id * {base_size} + least(id, {remainder})"
    stratum_size = f"{base_size}L + int(id < {remainder})"
    strata = users.sparkSession.range(sample_size)
    rank_pairs = strata.selectExpr(
        f"{stratum_start} + pmod(xxhash64(id), {stratum_size}) AS n"
    ).selectExpr(
        f"n % {n_users} + 1 AS one",
        f"(n + n DIV {n_users} + 1) % {n_users} + 1 AS other",
    )
    left_users = users.selectExpr("draw_rank AS one", "user_id")
    right_users = users.selectExpr("draw_rank AS other", "user_id AS neighbor_id")
    return rank_pairs.join(left_users, "one").join(right_users, "other")
