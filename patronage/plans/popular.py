"""Jobs that use the popularity model."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.numeric import desc_rounded
from patronage.functions.text import id_label
from patronage.models import matrix
from patronage.models.popularity import PopularityModel
from patronage.operators.selection import top_per_group
from patronage.plans.stages import PipelineStages
from patronage.programme.ratings import with_natural_keys
from patronage.sources.tables import store_csv
from patronage.workspace import output_folder


def popular_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the popularity model and return each item's average offset from its raters' means."""
    return PopularityModel.fit(PipelineStages(spark, data_dir).cells).offsets


def popular_top_n(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Recommend the top `limit` unrated items for each user in the triplet rating matrix."""
    ratings = PipelineStages(spark, data_dir).cells
    return PopularityModel.fit(ratings).recommend(ratings, limit)


def popular_predict(
    spark: SparkSession,
    data_dir: str,
    ratings_dir: str | None = None,
    users: tuple[int, int] | None = None,
) -> DataFrame:
    """Predict ratings of unvisited brands for all members with ratings, or the `users` ID range."""
    ratings = PipelineStages(spark, data_dir, ratings_dir=ratings_dir).brand_ratings
    return with_natural_keys(
        _predict_unvisited_brands(ratings, users), ratings, "brand_code"
    )


def prediction_matrix(
    spark: SparkSession,
    data_dir: str,
    ratings_dir: str | None = None,
    n_items: int = 9,
    users: tuple[int, int] | None = None,
) -> DataFrame:
    """Pivot predictions to one row per user, with a column for each of the first `n_items` brands."""
    ratings = PipelineStages(spark, data_dir, ratings_dir=ratings_dir).brand_ratings
    user_ids = _filter_user_range(ratings, users).select("user_id").distinct()
    pivoted_df = matrix.pivot_item_predictions(
        user_ids, _predict_unvisited_brands(ratings, users), range(1, n_items + 1)
    )
    return pivoted_df.select(
        "user_id", id_label("u", "user_id").alias("user_label"), *pivoted_df.columns[1:]
    )


def next_brand_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratings_dir: str | None = None,
) -> DataFrame:
    """Export a CSV mailing list with each reachable member's top-ranked unvisited brand."""
    stages = PipelineStages(spark, data_dir, ratings_dir=ratings_dir)
    sort_order = [desc_rounded("prediction"), "item_id"]
    top_predictions = top_per_group(
        _predict_unvisited_brands(stages.brand_ratings),
        ["user_id"],
        sort_order,
        1,
        "choice",
    )
    offers = (
        with_natural_keys(top_predictions, stages.brand_ratings, "brand_code")
        .join(stages.members.reachable(), "member_id", "semi")
        .select("member_id", "brand_code", "prediction")
    )
    return store_csv(offers, output_folder(spark, output_dir, "next_brand_offers"))


def _predict_unvisited_brands(
    ratings: DataFrame, users: tuple[int, int] | None = None
) -> DataFrame:
    return (
        PopularityModel.fit(ratings)
        .recommend(_filter_user_range(ratings, users))
        .drop("item_rank")
    )


def _filter_user_range(ratings: DataFrame, users: tuple[int, int] | None) -> DataFrame:
    return ratings.filter(ratings.user_id.between(*users)) if users else ratings
