"""Jobs that persist a model of the brand ratings and score the requested members or pairs.

Pass the `model` directory of an earlier run as `model_dir` to skip training.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import tuning
from patronage.models.alternation import MAX_PASSES
from patronage.models.factorization import FactorModel
from patronage.models.popularity import PopularityModel
from patronage.models.user_based import NeighborModel
from patronage.operators.lookup import Lookup
from patronage.operators.selection import union_all
from patronage.parallel import run_concurrently
from patronage.plans import files
from patronage.plans.stages import PipelineStages
from patronage.programme import visits
from patronage.programme.ratings import compute_brand_ratings
from patronage.sources.schemas import DELIVERED_POSTING_COLUMNS
from patronage.sources.tables import (
    read_sidecar_table,
    read_input_table,
    read_stored_parquet,
    store_parquet,
)
from patronage.workspace import output_folder, pin

_PAIR = {"member_id": "bigint", "brand_code": "string"}
_AS_CELL = "member_id AS user_id", "brand_code AS item_id", "rating"


def popular_member_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict target members' ratings of unvisited brands, even below the eligibility thresholds.

    `members_path` is a table with a `member_id` column; it defaults to the delivered card holders.
    """
    job_dir = output_folder(spark, output_dir, "popular_member_scoring")
    brand_counts = pin(PipelineStages(spark, data_dir).brand_counts)
    eligible_ratings = pin(compute_brand_ratings(brand_counts).selectExpr(*_AS_CELL))
    if model_dir is None:
        model_dir = f"{job_dir}/model"
        store_parquet(PopularityModel.fit(eligible_ratings).offsets, model_dir)
    if members_path:
        target_members = read_input_table(spark, members_path, {"member_id": "bigint"})
    else:
        target_members = files.card_holders_from_text(spark, data_dir).select(
            "member_id"
        )

    target_counts = brand_counts.join(target_members.distinct(), "member_id", "semi")
    known_ratings = pin(
        compute_brand_ratings(target_counts, min_visits=1, min_brands=1).selectExpr(
            *_AS_CELL
        )
    )
    predictions = PopularityModel(read_stored_parquet(spark, model_dir)).recommend(
        known_ratings
    )
    rated_users = eligible_ratings.selectExpr("user_id", "true AS is_rated").distinct()
    return predictions.join(rated_users, "user_id", "left").selectExpr(
        "user_id AS member_id",
        "item_id AS brand_code",
        "is_rated IS TRUE is_rated",
        "prediction",
    )


def brand_mf_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratings_dir: str | None = None,
    pairs_path: str | None = None,
    model_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Tune, train and save a matrix factorization model on all brand ratings, then score pairs.

    `pairs_path` is a table with `member_id` and `brand_code`; by default every active member is
    paired with every rated brand. A pair is scored only if both are present in the model.
    """
    stages = PipelineStages(spark, data_dir, ratings_dir=ratings_dir)
    ratings = stages.brand_ratings
    job_dir = output_folder(spark, output_dir, "brand_mf_scoring")
    if model_dir is None:
        model_dir = f"{job_dir}/model"
        _train_and_store(ratings, model_dir, max_passes)
    if pairs_path is None:
        pairs_path = f"{job_dir}/pairs"
        brands = ratings.select(F.collect_set("brand_code")).scalar()
        members = stages.cohort.table.withColumn("brands", brands)
        store_parquet(
            members.selectExpr("member_id", "explode(brands) AS brand_code"), pairs_path
        )

    pairs = pin(read_input_table(spark, pairs_path, _PAIR).distinct())
    indexed_pairs = pairs.join(ratings.select(*_PAIR, "rating"), list(_PAIR), "left")
    for key, table_name in zip(_PAIR, ("user_ids", "item_ids")):
        id_lookup = Lookup(read_sidecar_table(spark, model_dir, table_name), key)
        indexed_pairs = id_lookup.join(indexed_pairs, "left", skewed_like=pairs)
    setting_no = read_sidecar_table(spark, model_dir, "setting").first().setting_no
    scored = FactorModel.load(spark, model_dir).score(indexed_pairs)
    scored = scored.withColumn("setting_no", F.lit(setting_no)).select(
        *_PAIR,
        "rating",
        "is_scored",
        "setting_no",
        "user_factors",
        "item_factors",
        "prediction",
    )
    return store_parquet(scored, f"{job_dir}/predictions")


def ubcf_delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    delimiter: str = ",",
    members_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score members with newly delivered visits using a saved user-based model.

    `files_dir` holds postings files with headers and defaults to the archived files. Invalid lines
    are quarantined. `members_path` is a table of `member_id` values to score instead. Each member's
    ratings use both stored and delivered visits, with no minimum count. Deliveries never update the
    model, and members already in the model are excluded from their own neighbors.
    """
    stages = PipelineStages(spark, data_dir)
    job_dir = output_folder(spark, output_dir, "ubcf_delivery_scoring")
    cohort, outlets = stages.cohort_and_outlets()
    model_dir, new_postings = run_concurrently(
        spark,
        lambda: model_dir
        or _save_neighbor_model(stages.brand_ratings, f"{job_dir}/model"),
        lambda: files.csv_scan(spark, data_dir, job_dir, files_dir, delimiter),
    )
    if members_path:
        target_members = read_input_table(spark, members_path, {"member_id": "bigint"})
    else:
        target_members = visits.get_distinct_visits(new_postings, outlets).select(
            "member_id"
        )
    target_lookup = Lookup(
        cohort.join_even(target_members.distinct(), "semi"), "member_id"
    )

    postings = union_all(
        *(
            df.select(*DELIVERED_POSTING_COLUMNS)
            for df in (stages.postings, new_postings)
        )
    )
    target_visits = visits.get_distinct_visits(
        target_lookup.keep(visits.filter_visit_postings(postings)), outlets
    )
    ratings = pin(
        compute_brand_ratings(
            visits.count_visits_by_brand(target_visits), min_visits=1, min_brands=1
        )
    )
    user_id_map, item_id_map = (
        _extend_id_map(read_sidecar_table(spark, model_dir, table_name), ratings)
        for table_name in ("user_ids", "item_ids")
    )
    known_ratings = pin(
        Lookup(item_id_map, "brand_code").join(ratings).join(user_id_map, "member_id")
    )
    predictions = NeighborModel.load(spark, model_dir).predict_unrated(known_ratings)
    scored = (
        Lookup(item_id_map, "item_id")
        .join(predictions, skewed_like=known_ratings)
        .join(user_id_map, "user_id")
    )
    columns = "measure", *_PAIR, "user_id > 0 AS is_rated", "n_neighbors", "prediction"
    return store_parquet(scored.selectExpr(*columns), f"{job_dir}/predictions")


def _save_neighbor_model(ratings: DataFrame, model_dir: str) -> str:
    NeighborModel.fit(ratings).store(model_dir, **_build_id_maps(ratings))
    return model_dir


def _build_id_maps(ratings: DataFrame) -> dict[str, DataFrame]:
    return {
        "user_ids": ratings.select("member_id", "user_id").distinct(),
        "item_ids": ratings.select("brand_code", "item_id").distinct(),
    }


def _extend_id_map(id_map: DataFrame, df: DataFrame) -> DataFrame:
    """Extend a model's key-to-ID map with negative IDs for unseen keys in `df`."""
    key = id_map.columns[0]
    unseen_keys = df.select(key).distinct().join(id_map, key, "anti")
    return id_map.union(
        pin(unseen_keys.select(key, -1 - F.monotonically_increasing_id()))
    )


def _train_and_store(ratings: DataFrame, model_dir: str, max_passes: int) -> None:
    setting_no, model = tuning.fit_best(ratings, max_passes=max_passes)
    best_params = {
        "setting_no": setting_no,
        **asdict(tuning.DEFAULT_GRID[setting_no - 1]),
    }
    params_df = ratings.sparkSession.range(1).select(
        *(F.lit(v).alias(k) for k, v in best_params.items())
    )
    model.store(model_dir, setting=params_df, **_build_id_maps(ratings))
