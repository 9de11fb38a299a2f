"""Maintain the active cohort from a stream of monthly status rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.operators.lookup import Lookup
from patronage.sources.batch_store import BatchStore, Table
from patronage.streaming.runner import create_store_writer

COHORT = Table(
    "cohort", {"member_id": "bigint", "activity_period": "int"}, ("member_id",)
)
# Stored separately because the latest month may have no active members yet.
LATEST_PERIOD = Table("latest_period", {"activity_period": "int"})


def maintain_cohort(
    status: DataFrame, known_members: Lookup, store: BatchStore
) -> DataStreamWriter:
    """Maintain `COHORT` as the `known_members` who are active in the latest month seen so far.

    The first row for a newer month resets the cohort. Late rows for the current month add members,
    and rows for earlier months are ignored.
    """

    def update_cohort(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store.read(LATEST_PERIOD).withColumn(
            "stored", F.col("activity_period")
        )
        periods = stored_df.unionByName(
            batch_df.select("activity_period"), allowMissingColumns=True
        )
        stored_period, latest_period = periods.select(
            F.max("stored"), F.max("activity_period")
        ).first()

        active_df = batch_df.filter(
            F.col("has_activity") & (F.col("activity_period") == F.lit(latest_period))
        )
        members = known_members.keep(active_df.select(*COHORT.columns).distinct())
        if latest_period == stored_period:
            store.commit(batch_id, {COHORT: members})
        else:
            period_df = store.spark.range(1).select(
                F.lit(latest_period).alias("activity_period")
            )
            store.commit(
                batch_id, replacements={COHORT: members, LATEST_PERIOD: period_df}
            )

    return create_store_writer(
        status.select(*COHORT.columns, "has_activity"), store, update_cohort
    )
