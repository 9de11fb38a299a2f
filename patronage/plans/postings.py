"""Jobs that filter, index, export and audit point postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import id_label
from patronage.operators import ordering
from patronage.plans.stages import PipelineStages
from patronage.programme import audits, estimates, ratings, visits
from patronage.sources.extracts import ExtractReader
from patronage.sources.tables import store_sorted
from patronage.workspace import output_folder


def earn_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cohort's point-earning card and partner postings, including duplicates."""
    return PipelineStages(spark, data_dir).earning


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign members with postings the labels and contiguous 1-based IDs that matrix models need."""
    users = ordering.dense_ids(
        ExtractReader(spark, data_dir)["point_postings"], "member_id", "user_id"
    )
    return users.withColumn("user_label", id_label("u", "user_id"))


def sorted_postings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all postings sorted by member, then newest first; file names follow the sort order."""
    postings = ExtractReader(spark, data_dir)["point_postings"]
    tiebreakers = (
        "points",
        "source_id",
        "point_type_id",
        "description",
        "load_date",
        "_copy",
    )
    sort_order = [
        F.asc_nulls_last("member_id"),
        F.desc_nulls_last("point_ts"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    # Add a unique ID so that many exact duplicates can be spread across partitions, avoiding skew.
    postings_with_id = postings.withColumn("_copy", F.monotonically_increasing_id())
    numbered_postings = ordering.number_rows(postings_with_id, sort_order, "row_no")
    output_path = output_folder(spark, output_dir, "sorted_postings")
    return store_sorted(
        numbered_postings.select("row_no", *postings.columns), output_path, "row_no"
    )


def posting_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving, incomplete and unknown-location postings per load date."""
    extracts = ExtractReader(spark, data_dir)
    return audits.audit_delivery_quality(
        extracts["point_postings"], extracts["partner_locations"]
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct members at each pipeline stage, from raw postings to ratings."""
    stages = PipelineStages(spark, data_dir)
    return audits.compute_funnel_counts(
        {
            "point_postings": stages.postings,
            "member_profile": stages.members.profiles(),
            "active_cohort": stages.cohort.table,
            "earn_transactions": stages.earning,
            "merchant_transactions": stages.merchant_transactions,
            "activity_band": stages.band_visits,
            "merchant_ratings": ratings.compute_merchant_ratings(stages.band_visits),
            "partner_visits": stages.partner_visits,
            "eligible_members": ratings.filter_eligible_members(
                visits.aggregate_member_visits(stages.brand_counts)
            ),
            "brand_ratings": ratings.compute_brand_ratings(stages.brand_counts),
        }
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of earning postings per active member, for choosing activity thresholds."""
    return estimates.estimate_activity_percentiles(
        PipelineStages(spark, data_dir).earning
    )
