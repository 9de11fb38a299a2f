"""Jobs that build member profiles, the active cohort and the wide analysis table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.selection import keep_first
from patronage.plans.stages import PipelineStages
from patronage.programme import audits
from patronage.programme.members import get_latest_status_snapshot
from patronage.programme.wide_table import WideTable
from patronage.sources.extracts import ExtractReader
from patronage.sources.tables import store_parquet
from patronage.workspace import output_folder

_MEMBER_EXTRACTS = (
    "account_balance",
    "enrollment",
    "member_attributes",
    "customer_detail",
)
_WIDE_EXTRACTS = (
    "member_attributes",
    "enrollment",
    "customer_detail",
    "point_postings",
    "partner_locations",
)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly status rows for the latest period across the whole table."""
    return get_latest_status_snapshot(
        ExtractReader(spark, data_dir)["quality_activity"]
    )


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join balance, enrollment, attributes and latest status; duplicate keys cause join fan-out."""
    return PipelineStages(spark, data_dir).members.profiles()


def active_cohort(
    spark: SparkSession, data_dir: str, require_is_active: bool = False
) -> DataFrame:
    """Return members with activity in the latest month, the population used by every rating job."""
    return PipelineStages(spark, data_dir).members.active(require_is_active)


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's active cohort size and counts of members who entered and left."""
    return PipelineStages(spark, data_dir).members.history()


def member_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate, conflicting and missing member keys in each member extract."""
    extracts = ExtractReader(spark, data_dir)
    tables = {name: extracts[name] for name in _MEMBER_EXTRACTS}
    return audits.audit_member_keys(tables, extracts["point_postings"])


def universal_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dedupe_locations: bool = False,
) -> DataFrame:
    """Write the wide member-posting table to Parquet for card holders who open email.

    Also registers the five source extracts as views. Duplicate location codes fan out the matching
    postings unless `dedupe_locations` is set, which keeps only the first row per code.
    """
    extracts = ExtractReader(spark, data_dir)
    extracts.register(*_WIDE_EXTRACTS)
    *tables, locations = (extracts[name] for name in _WIDE_EXTRACTS)
    if dedupe_locations:
        locations = keep_first(locations, "location_code", ["row_order"])
    wide_df = WideTable(*tables, locations).rows()
    return store_parquet(wide_df, output_folder(spark, output_dir, "universal_dataset"))


def universal_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure wide-table join fan-out per member from duplicate member rows and location codes."""
    extracts = ExtractReader(spark, data_dir)
    return WideTable(*(extracts[name] for name in _WIDE_EXTRACTS)).inflation()
