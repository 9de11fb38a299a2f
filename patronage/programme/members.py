"""Member profiles and active cohort selection."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup, join_all
from patronage.operators.ordering import dense_ids
from patronage.operators.selection import filter_to_max, intersect_keys


def is_card_holder() -> Column:
    """Return a predicate matching members who hold the debit or credit card."""
    return F.col("is_bns") | F.col("is_vcl")


def get_latest_status_snapshot(status: DataFrame) -> DataFrame:
    """Return status rows for the latest month in the whole table, not the latest per member."""
    return filter_to_max(status, "activity_period")


@dataclass(frozen=True)
class Members:
    """The four member tables. None is guaranteed to have exactly one row per member."""

    balances: DataFrame
    enrollment: DataFrame
    attributes: DataFrame
    status: DataFrame

    def accounts(self) -> DataFrame:
        """Join balances, enrollment and attributes on `member_id`; duplicate keys fan out."""
        return join_all("member_id", self.balances, self.enrollment, self.attributes)

    def profiles(self) -> DataFrame:
        """Join accounts to every matching status row from the latest month."""
        status = get_latest_status_snapshot(self.status).drop("activity_period")
        return join_all(
            "member_id", self.balances, self.enrollment, self.attributes, status
        )

    def on_file(self) -> DataFrame:
        """Return members present in all of the balance, enrollment and attribute tables."""
        return intersect_keys(
            "member_id", self.balances, self.enrollment, self.attributes
        )

    def active(self, require_is_active: bool = False) -> DataFrame:
        """Return members with activity in the latest month, optionally requiring `is_active`."""
        members = self._with_attribute("is_active") if require_is_active else self
        return members._with_latest_status("has_activity")

    def reachable(self) -> DataFrame:
        """Return members who open email and are marketable and reachable in the latest month."""
        email_openers = self._with_attribute("opens_email")
        return email_openers._with_latest_status("is_marketable AND is_reachable")

    def history(self) -> DataFrame:
        """Compute each month's active cohort size and how many members entered and left it."""
        valid_status = self.status.dropna(subset=["activity_period"])
        period_lookup = Lookup(
            dense_ids(valid_status, "activity_period", "period_no"), "activity_period"
        )
        active = (
            valid_status.filter("has_activity")
            .select("member_id", "activity_period")
            .distinct()
        )
        cohorts = period_lookup.join(active, skewed_like=valid_status).join(
            self.on_file(), "member_id", "semi"
        )

        prev_active_period = F.lag("period_no").over(
            Window.partitionBy("member_id").orderBy("period_no")
        )
        cohort_sizes = (
            cohorts.withColumn("stayed", prev_active_period == F.col("period_no") - 1)
            .groupBy("period_no")
            .agg(F.count("*").alias("n_active"), F.count_if("stayed").alias("n_stayed"))
        )
        # Emit each month's size twice: as its own count and as the next month's opening count.
        period_counts = cohort_sizes.selectExpr(
            "stack(2, period_no, n_active, n_stayed, 0L, period_no + 1, 0L, 0L, n_active)"
            " AS (period_no, n_active, n_stayed, n_before)"
        )
        return (
            period_lookup.table.join(period_counts, "period_no", "left")
            .groupBy("activity_period")
            .agg(
                F.sum("n_active").alias("n_active"),
                F.expr("sum(n_active - n_stayed) AS n_entered"),
                F.expr("sum(n_before - n_stayed) AS n_left"),
            )
            .fillna(0)
        )

    def _with_attribute(self, condition: str) -> "Members":
        return replace(self, attributes=self.attributes.filter(condition))

    def _with_latest_status(self, condition: str) -> DataFrame:
        status = get_latest_status_snapshot(self.status).filter(condition)
        return intersect_keys(
            "member_id", self.balances, self.enrollment, self.attributes, status
        )
