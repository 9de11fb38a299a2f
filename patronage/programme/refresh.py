"""Incrementally update stored brand ratings by month, with stable user and item ids.

A batch is one calendar month of `load_date`, numbered yyyymm. Each batch upserts the ratings of
members with a new visit in that month, and appends new members and brands to the id mappings.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import year_month
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import number_rows
from patronage.parallel import run_concurrently
from patronage.programme.ratings import compute_brand_ratings
from patronage.programme.visits import VISIT_KEY, filter_visit_postings, with_brand
from patronage.sources.batch_store import BatchStore, Table
from patronage.sources.schemas import EXTRACT_SCHEMAS
from patronage.workspace import output_folder, pin

# An open month is committed again as new data arrives. Commit numbers are yyyymm times this
# value, plus the revision number.
REVISIONS = 100_000

_MEMBER_BRAND_SCHEMA = {"member_id": "bigint", "brand_code": "string"}
SEEN_VISITS = Table(
    "seen_visits", {name: EXTRACT_SCHEMAS["point_postings"][name] for name in VISIT_KEY}
)
VISIT_COUNTS = Table(
    "visit_counts",
    {**_MEMBER_BRAND_SCHEMA, "n_visits": "bigint"},
    tuple(_MEMBER_BRAND_SCHEMA),
)
USER_IDS = Table("user_ids", {"member_id": "bigint", "user_id": "bigint"})
ITEM_IDS = Table("item_ids", {"brand_code": "string", "item_id": "bigint"})
RATINGS = Table(
    "ratings",
    {
        **_MEMBER_BRAND_SCHEMA,
        "rating": "double",
        "user_id": "bigint",
        "item_id": "bigint",
        "first_batch": "int",
    },
    tuple(_MEMBER_BRAND_SCHEMA),
)


def refresh_ratings(
    store: BatchStore,
    postings: DataFrame,
    cohort: Lookup,
    outlets: Lookup,
    end_month: int | None = None,
) -> None:
    """Commit each pending month in order, including the last committed one if it has new visits.

    Changes for the whole backlog are computed in a single scan and staged by month.
    """
    load_date = F.col("load_date")
    last_commit = store.last_batch()
    pending = postings.filter(load_date >= _month_start(last_commit // REVISIONS))
    if end_month is not None:
        pending = pending.filter(load_date < _month_start(end_month, 1))
    pending = pending.withColumn("batch", year_month(load_date))
    new_visits = _find_new_visits(store, pending, cohort, outlets)
    new_months = pending.filter(F.col("batch") > last_commit // REVISIONS).select(
        "batch"
    )
    backlog = sorted(new_months.union(new_visits.select("batch")).distinct().collect())
    if not backlog:
        return

    changes = _compute_table_changes(store, new_visits)
    staged = run_concurrently(
        store.spark, *(partial(_stage_by_month, df) for df in changes.values())
    )
    for (month,) in backlog:
        month_changes = {
            table: df.filter(F.col("batch") == month)
            for table, df in zip(changes, staged)
        }
        store.commit(max(month * REVISIONS, last_commit + 1), month_changes)


def _stage_by_month(rows: DataFrame) -> DataFrame:
    staging_path = output_folder(rows.sparkSession, None, "changes")
    rows.write.partitionBy("batch").parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def _find_new_visits(
    store: BatchStore, incoming: DataFrame, cohort: Lookup, outlets: Lookup
) -> DataFrame:
    """Return visits not seen in earlier batches, each with the first `batch` it appears in."""
    postings = filter_visit_postings(incoming)
    grouped_visits = with_brand(postings, outlets).groupBy(*VISIT_KEY, "brand_code")
    new_visits = grouped_visits.agg(F.min("batch").alias("batch"))
    if store.last_batch() >= 0:
        # Duplicates share a date, so filter the history to those dates to avoid shuffling the rest.
        day = F.to_date("point_ts").alias("day")
        days = Lookup(postings.select(day).distinct(), "day")
        new_visits = new_visits.join(
            days.keep(store.read(SEEN_VISITS).select("*", day)), VISIT_KEY, "anti"
        )
    return pin(cohort.join(new_visits, "semi", skewed_like=postings))


def _month_start(batch: int, month_offset: int = 0) -> Column:
    """Return the month's first day as a constant, for predicate pushdown and partition pruning."""
    year, month = divmod(batch, 100) if batch > 0 else (0, 1)
    return F.add_months(F.make_date(F.lit(year), F.lit(month), F.lit(1)), month_offset)


def _compute_table_changes(
    store: BatchStore, new_visits: DataFrame
) -> dict[Table, DataFrame]:
    """Compute the rows to upsert or append to each table for every batch in `new_visits`."""
    affected_members = Lookup(new_visits.select("member_id").distinct(), "member_id")
    counts = pin(
        _compute_cumulative_visit_counts(
            store.read(VISIT_COUNTS, only=affected_members), new_visits
        )
    )

    existing_ratings = store.read(RATINGS, only=affected_members).select(
        *_MEMBER_BRAND_SCHEMA, "first_batch"
    )
    first_batch = F.coalesce(
        "first_batch", F.min("batch").over(Window.partitionBy(*_MEMBER_BRAND_SCHEMA))
    )
    ratings = pin(
        compute_brand_ratings(counts, per=("member_id", "batch"))
        .join(existing_ratings, list(_MEMBER_BRAND_SCHEMA), "left")
        .withColumn("first_batch", first_batch)
    )

    new_users, new_items = run_concurrently(
        store.spark,
        lambda: _assign_new_ids(store, USER_IDS, ratings),
        lambda: _assign_new_ids(store, ITEM_IDS, ratings),
    )
    users = store.read(USER_IDS).unionByName(new_users.drop("batch"))
    items = store.read(ITEM_IDS).unionByName(new_items.drop("batch"))
    return {
        SEEN_VISITS: new_visits,
        VISIT_COUNTS: counts,
        USER_IDS: new_users,
        ITEM_IDS: new_items,
        RATINGS: Lookup(items, "brand_code").join(ratings).join(users, "member_id"),
    }


def _compute_cumulative_visit_counts(
    stored_counts: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Compute each member's cumulative visits per brand as of every batch with a new visit of theirs."""
    increments = new_visits.groupBy(*_MEMBER_BRAND_SCHEMA, "batch").agg(
        F.count("*").alias("n_visits")
    )
    return (
        increments.unionByName(stored_counts, allowMissingColumns=True)
        .withColumn(
            "batches", F.collect_set("batch").over(Window.partitionBy("member_id"))
        )
        .withColumn(
            "batch", F.expr("explode(filter(batches, b -> b >= coalesce(batch, b)))")
        )
        .groupBy(*_MEMBER_BRAND_SCHEMA, "batch")
        .agg(F.sum("n_visits").alias("n_visits"))
    )


def _assign_new_ids(
    store: BatchStore, id_table: Table, ratings: DataFrame
) -> DataFrame:
    """Assign sequential ids to unmapped keys, ordered by first rated batch and then by key."""
    key_column, id_column = id_table.columns
    existing_ids = store.read(id_table)
    new_keys = (
        ratings.groupBy(key_column)
        .agg(F.min("batch").alias("batch"))
        .join(existing_ids, key_column, "anti")
    )
    return number_rows(
        new_keys, ["batch", key_column], id_column, start=existing_ids.count() + 1
    )
