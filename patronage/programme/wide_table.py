"""Build the wide member-by-posting table for analysts and measure its join fan-out."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.lookup import (
    Lookup,
    left_join_many,
    suffix_overlapping_columns,
)
from patronage.parallel import run_concurrently
from patronage.programme.members import is_card_holder


@dataclass(frozen=True)
class WideTable:
    """Card holders who open email, joined to their details, postings and outlets."""

    attributes: DataFrame
    enrollment: DataFrame
    details: DataFrame
    postings: DataFrame
    locations: DataFrame

    def rows(self) -> DataFrame:
        """Return all joined rows without deduplication, including members with no postings.

        `city_x` is the member's city and `city_y` the outlet's.
        """
        details, locations = suffix_overlapping_columns(self.details, self.locations)
        cards, outlets = run_concurrently(
            self.postings.sparkSession,
            lambda: Lookup(self.enrollment.filter(is_card_holder()), "member_id"),
            lambda: Lookup(
                locations.withColumnRenamed("location_code", "source_id"), "source_id"
            ),
        )
        card_holders = cards.join(self.attributes.filter("opens_email"))
        with_details = left_join_many(card_holders, details, "member_id")
        with_postings = left_join_many(with_details, self.postings, "member_id")
        return outlets.join(with_postings, "left")

    def inflation(self) -> DataFrame:
        """Compare rows and points per member: in the wide table, with deduplicated outlets, and at source.

        The metrics are computed by multiplying counts, so the wide table is never built.
        """
        outlet_counts = self.locations.groupBy(
            F.col("location_code").alias("source_id")
        ).count()
        with_fanout = (
            Lookup(outlet_counts, "source_id")
            .join(self.postings, "left")
            .fillna({"count": 1})
        )
        posting_totals = with_fanout.groupBy("member_id").agg(
            F.count("*").alias("n_postings"),
            F.sum("points").alias("posted_points"),
            F.sum("count").alias("listed_rows"),
            F.sum(F.col("count") * F.col("points")).alias("listed_points"),
        )
        return (
            _count_rows_per_member(
                self.attributes.filter("opens_email"), "n_attributes"
            )
            .join(
                _count_rows_per_member(
                    self.enrollment.filter(is_card_holder()), "n_cards"
                ),
                "member_id",
            )
            .join(
                _count_rows_per_member(self.details, "n_details"), "member_id", "left"
            )
            .join(posting_totals, "member_id", "left")
            .fillna(0)
            .withColumn(
                "copies", F.expr("n_attributes * n_cards * greatest(n_details, 1)")
            )
            .selectExpr(
                "member_id",
                "copies * greatest(listed_rows, 1) AS wide_rows",
                "copies * listed_points AS wide_points",
                "copies * greatest(n_postings, 1) AS deduped_rows",
                "copies * posted_points AS deduped_points",
                "n_postings",
                "posted_points",
            )
        )


def _count_rows_per_member(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("member_id").agg(F.count("*").alias(output_column))
