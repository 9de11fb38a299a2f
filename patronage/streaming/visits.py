"""Maintain partner visits and their derived tables from a stream of postings.

Postings can be redelivered or arrive months late, and neither may affect the results. There is
therefore no watermark: Spark's state store retains every cohort visit and emits only new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.functions.numeric import total
from patronage.operators.lookup import Lookup
from patronage.programme import visits
from patronage.programme.ratings import compute_brand_ratings
from patronage.programme.refresh import SEEN_VISITS, VISIT_COUNTS
from patronage.sources.batch_store import BatchStore, Table
from patronage.streaming.runner import create_store_writer
from patronage.workspace import pin

VISITS = Table("visits", {**SEEN_VISITS.columns, "brand_code": "string"})
RATINGS = Table(
    "ratings",
    {**VISIT_COUNTS.columns, "total_visits": "bigint", "rating": "double"},
    VISIT_COUNTS.keys,
)
DAILY_TOTALS = Table(
    "daily_totals",
    {
        "visit_date": "date",
        "brand_code": "string",
        "n_visits": "bigint",
        "n_members": "bigint",
        "total_points": "bigint",
    },
    ("visit_date", "brand_code"),
)


def maintain_visits(
    postings: DataFrame, cohort: Lookup, outlets: Lookup, store: BatchStore
) -> DataStreamWriter:
    """Deduplicate the cohort's visits and append the new ones to `VISITS`."""

    def append_visits(new_visits: DataFrame, batch_id: int) -> None:
        store.commit(batch_id, {VISITS: new_visits})

    return create_store_writer(
        visits.get_distinct_visits(cohort.keep(postings), outlets), store, append_visits
    )


def maintain_ratings(
    postings: DataFrame, cohort: Lookup, outlets: Lookup, store: BatchStore
) -> DataStreamWriter:
    """Upsert all `RATINGS` for every member with a new visit.

    Counts are also stored for members who are not yet eligible, so their early visits are not lost.
    """

    def upsert_ratings(new_visits: DataFrame, batch_id: int) -> None:
        batch_counts = pin(visits.count_visits_by_brand(new_visits))
        affected_members = Lookup(
            batch_counts.select("member_id").distinct(), "member_id"
        )
        combined = store.read(VISIT_COUNTS, only=affected_members).unionByName(
            batch_counts
        )
        counts = pin(
            combined.groupBy(*VISIT_COUNTS.keys).agg(
                F.sum("n_visits").alias("n_visits")
            )
        )
        store.commit(
            batch_id, {VISIT_COUNTS: counts, RATINGS: compute_brand_ratings(counts)}
        )

    return create_store_writer(
        visits.get_distinct_visits(cohort.keep(postings), outlets),
        store,
        upsert_ratings,
    )


def maintain_daily_totals(
    postings: DataFrame, cohort: Lookup, outlets: Lookup, store: BatchStore
) -> DataStreamWriter:
    """Upsert `DAILY_TOTALS` for every date and brand with a new visit.

    Distinct member counts are not additive, but counts of first occurrences are. Each posting
    therefore emits two events, one for the visit and one for its (date, brand, member) key, and both
    are deduplicated across batches.
    """
    events = (
        visits.with_brand(visits.filter_visit_postings(cohort.keep(postings)), outlets)
        .selectExpr(
            "to_date(point_ts) AS visit_date",
            "brand_code",
            "member_id",
            "explode(array(struct(points, source_id, point_ts), NULL)) AS visit",
        )
        .dropDuplicates()
    )

    def upsert_daily_totals(new_events: DataFrame, batch_id: int) -> None:
        by_date_and_brand = new_events.groupBy(*DAILY_TOTALS.keys)
        batch_totals = by_date_and_brand.agg(
            F.count("visit").alias("n_visits"),
            F.count_if(F.isnull("visit")).alias("n_members"),
            total("visit.points").alias("total_points"),
        )
        store.commit(
            batch_id, {DAILY_TOTALS: store.added_up(DAILY_TOTALS, batch_totals)}
        )

    return create_store_writer(events, store, upsert_daily_totals)
