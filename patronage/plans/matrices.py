"""Jobs that build, summarise and split rating matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import matrix, splits
from patronage.models.splits import ROW_SEED, TRAIN_SHARE, USER_SEED
from patronage.operators.selection import union_all
from patronage.plans.stages import PipelineStages
from patronage.programme import ratings


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item matrix from raw triplets, summing ratings for duplicate pairs."""
    return PipelineStages(spark, data_dir).rating_matrix


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density and mean rating of the brand, merchant and triplet matrices."""
    stages = PipelineStages(spark, data_dir)
    # Skip assigning dense user and item IDs, since they do not affect these statistics.
    brand_ratings = ratings.compute_brand_ratings(stages.brand_counts).select(
        "member_id", "brand_code", "rating"
    )
    rating_sets = {
        "brand": brand_ratings.toDF(*matrix.RATING_COLUMNS),
        "merchant": ratings.compute_merchant_ratings(stages.band_visits).toDF(
            *matrix.RATING_COLUMNS
        ),
        "triplets": stages.rating_matrix,
    }
    summaries = [
        matrix.summary(ratings_df).select(F.lit(name).alias("rating_set"), "*")
        for name, ratings_df in rating_sets.items()
    ]
    return union_all(*summaries)


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre ratings by subtracting each user's mean rating."""
    return matrix.centre_by_user_mean(PipelineStages(spark, data_dir).cells)


def split_users(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = USER_SEED,
) -> DataFrame:
    """Assign an exact fraction of users to the training set, deterministically for a given seed."""
    return splits.assign_users(PipelineStages(spark, data_dir).cells, train_share, seed)


def split_given(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = USER_SEED,
) -> DataFrame:
    """Build an all-but-one split: hold out one rating per test user and mark the rest as known."""
    return splits.hold_out_users(
        PipelineStages(spark, data_dir).cells, train_share, seed=seed
    ).cells


def split_given_n(
    spark: SparkSession,
    data_dir: str,
    train_share: float = 0.7,
    given: int = 3,
    seed: int = USER_SEED,
) -> DataFrame:
    """Build a given-N split: keep `given` known ratings per test user to simulate a cold start."""
    return splits.hold_out_users(
        PipelineStages(spark, data_dir).cells, train_share, given, seed
    ).cells


def split_rows(spark: SparkSession, data_dir: str, seed: int = ROW_SEED) -> DataFrame:
    """Hold out an exact number of ratings, about one per user, deterministically for a given seed."""
    return splits.hold_out_cells(PipelineStages(spark, data_dir).cells, seed).cells
