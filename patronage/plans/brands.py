"""Jobs that derive brand ratings from visits to the partner's restaurants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.selection import keep_first
from patronage.plans.stages import PipelineStages
from patronage.programme import ratings, refresh, visits
from patronage.programme.settings import DEFAULT_PROGRAMME, ProgrammeConfig
from patronage.sources.batch_store import BatchStore
from patronage.sources.extracts import ExtractReader
from patronage.sources.tables import store_parquet
from patronage.workspace import output_folder


def location_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per location code, with the code's row and distinct brand counts."""
    locations = ExtractReader(spark, data_dir)["partner_locations"]
    aggregations = {"n_rows": F.count("*"), "n_brands": F.count_distinct("brand_code")}
    return keep_first(locations, "location_code", ["row_order"], **aggregations)


def partner_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cohort's distinct, complete partner outlet visits, with their brands."""
    return PipelineStages(spark, data_dir).partner_visits


def eligible_members(
    spark: SparkSession,
    data_dir: str,
    min_visits: int = ratings.MIN_VISITS,
    min_brands: int = ratings.MIN_BRANDS,
) -> DataFrame:
    """Return the members who meet the partner visit and brand thresholds for ratings."""
    totals = visits.aggregate_member_visits(
        PipelineStages(spark, data_dir).brand_counts
    )
    return ratings.filter_eligible_members(totals, min_visits, min_brands)


def eligibility_grid(
    spark: SparkSession, data_dir: str, max_visits: int = 10, max_brands: int = 9
) -> DataFrame:
    """Count eligible members and ratings for each combination of visit and brand thresholds."""
    totals = visits.aggregate_member_visits(
        PipelineStages(spark, data_dir).brand_counts
    )
    return ratings.compute_threshold_grid(totals, max_visits, max_brands)


def brand_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_visits: int = ratings.MIN_VISITS,
    min_brands: int = ratings.MIN_BRANDS,
    programme: ProgrammeConfig = DEFAULT_PROGRAMME,
    text_na: bool = False,
) -> DataFrame:
    """Write each active member's 0 to 10 rating per partner brand, for use as model input."""
    stages = PipelineStages(spark, data_dir, programme=programme, text_na=text_na)
    ratings_df = ratings.compute_brand_ratings(
        stages.brand_counts, min_visits, min_brands
    )
    indexed_df = ratings.with_matrix_ids(ratings_df, "brand_code")
    return store_parquet(indexed_df, output_folder(spark, output_dir, "brand_ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's rating histogram, to distinguish regular from occasional customers."""
    ratings_df = ratings.compute_brand_ratings(
        PipelineStages(spark, data_dir).brand_counts
    )
    return ratings.compute_rating_distribution(ratings_df, "brand_code")


def brand_ratings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Incrementally merge monthly deliveries into the stored brand ratings, preserving matrix IDs.

    Subsequent runs pick up new data for the last merged month, then process the remaining months
    up to and including `through`.
    """
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(spark, output_folder(spark, output_dir, "brand_ratings_refresh"))
    refresh.refresh_ratings(
        store, stages.postings, *stages.cohort_and_outlets(), through
    )
    return store.read(refresh.RATINGS)
