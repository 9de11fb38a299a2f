"""Test that stored tables are unaffected by how input is batched, replayed or interrupted."""

import os
import random
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.plans import brands, brands_sql, members, streams
from patronage.plans.compose_sql import with_ctes
from patronage.plans.stages import PipelineStages
from patronage.programme import refresh
from patronage.sources import batch_store
from patronage.sources.batch_store import BatchStore, Table
from tests.awkward import POSTING_LINES, make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_extract_table,
    write_extracts,
)
from tests.test_jobs_match_sql import statement_for

TOTALS = Table("totals", {"key": "string", "n": "bigint"}, ("key",))


def fail_at_next_commit(patch, committed):
    """Fail after a batch's files are written, just before or just after its commit marker."""
    original_make_folder = batch_store.make_folder

    def failing_make_folder(spark, folder):
        if committed:
            original_make_folder(spark, folder)
        raise InterruptedError

    patch.setattr(batch_store, "make_folder", failing_make_folder)


def test_store_accumulates_skips_replayed_batches_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_store, "MAX_CHANGE_SETS", 2)
    store = BatchStore(spark, str(tmp_path))
    for batch_id, keys in (0, ["a", None]), (1, [None, "b"]), (1, ["a"]), (5, ["a"]):
        increments_df = spark.createDataFrame(
            [(key, 1) for key in keys], "key string, n bigint"
        )
        store.commit(batch_id, {TOTALS: store.added_up(TOTALS, increments_df)})
    assert_same_rows(store.versions(TOTALS), [("a", 2, 5), (None, 2, 1), ("b", 1, 1)])


def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch):
    store = BatchStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_next_commit(patch, committed=False)
        store.commit(0, {TOTALS: spark.sql("SELECT 'lost' AS key, 1 AS n")})
    assert store.last_batch() == -1 and store.read(TOTALS).isEmpty()
    store.commit(0, {TOTALS: spark.sql("SELECT 'kept' AS key, 1 AS n")})
    assert_same_rows(store.read(TOTALS), [("kept", 1)])


def test_refresh_preserves_assigned_ids(spark, tmp_path):
    def make_visit(member, outlet, day, month):
        return (
            member,
            5,
            outlet,
            1282,
            datetime(2025, 1, day),
            None,
            date(2025, month, 28),
        )

    member_ids = (1, 9)
    input_dir = write_extracts(
        tmp_path / "extracts",
        point_postings=[
            *(make_visit(9, outlet, 1, month=1) for outlet in (2, 3, 4)),
            *(make_visit(1, outlet, 1, month=1) for outlet in (1, 2)),
            make_visit(9, 2, 1, month=3),
            make_visit(9, 2, 2, month=3),
            make_visit(1, 3, 1, month=3),
        ],
        account_balance=[(member, 0) for member in member_ids],
        enrollment=[(member, 0, True, True, True) for member in member_ids],
        member_attributes=[(member, True, True, 0, 0) for member in member_ids],
        quality_activity=[
            (member, 202503, True, True, True, True) for member in member_ids
        ],
        partner_locations=[
            (code, code, brand, None, None) for code, brand in enumerate("ABCD", 1)
        ],
    )
    january_df = brands.brand_ratings_refresh(
        spark, input_dir, str(tmp_path), through=202502
    )
    assert_same_rows(
        january_df, [(9, b, 3.33, 1, item, 202501) for item, b in enumerate("BCD", 1)]
    )
    expected = [
        (9, "B", 5.0, 1, 1, 202501),
        (9, "C", 2.5, 1, 2, 202501),
        (9, "D", 2.5, 1, 3, 202501),
        (1, "A", 3.33, 2, 4, 202503),
        (1, "B", 3.33, 2, 1, 202503),
        (1, "C", 3.33, 2, 2, 202503),
    ]
    for _ in range(2):
        assert_same_rows(
            brands.brand_ratings_refresh(spark, input_dir, str(tmp_path)), expected
        )


def test_backlog_refresh_matches_monthly_refreshes(spark, awkward_dir, tmp_path):
    stages = PipelineStages(spark, awkward_dir)
    monthly_store, backlog_store = (
        BatchStore(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for store, months in (monthly_store, (202411, 202412, 202501)), (
        backlog_store,
        [202501],
    ):
        for month in months:
            refresh.refresh_ratings(
                store, stages.postings, stages.cohort, stages.outlets, month
            )
    for table in refresh.RATINGS, refresh.USER_IDS, refresh.ITEM_IDS:
        assert_same_rows(backlog_store.versions(table), monthly_store.versions(table))


def test_refresh_updates_open_month_with_stable_ids(spark, awkward_dir, tmp_path):
    stages = PipelineStages(spark, awkward_dir)
    store = BatchStore(spark, str(tmp_path))
    ids = []
    for day in "2024-12-02", "2024-12-31":
        predicate = f"load_date <= DATE '{day}'"
        postings_df = stages.postings.filter(predicate)
        refresh.refresh_ratings(store, postings_df, stages.cohort, stages.outlets)
        query = (
            f"SELECT member_id, brand_code, rating FROM ({brands_sql.BRAND_RATINGS})"
        )
        expected_sql = with_ctes(
            query, point_postings=f"FROM main.point_postings WHERE {predicate}"
        )
        ratings_df = store.read(refresh.RATINGS)
        assert_matches_sql(
            ratings_df.select(ratings_df.columns[:3]), expected_sql, awkward_dir
        )
        ids.append(set(ratings_df.drop("rating").collect()))
    assert ids[0] < ids[1] and store.last_batch() == 202412 * refresh.REVISIONS + 1


def test_interrupted_refresh_resumes_from_failed_month(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stages = PipelineStages(spark, awkward_dir)
    store = BatchStore(spark, str(tmp_path))
    months = []

    def fail_on_seventh_commit(batch_id, changes):
        months.append(batch_id // refresh.REVISIONS)
        if len(months) == 7:
            raise InterruptedError
        BatchStore.commit(store, batch_id, changes)

    monkeypatch.setattr(store, "commit", fail_on_seventh_commit)
    refresh_args = store, stages.postings, stages.cohort, stages.outlets
    with pytest.raises(InterruptedError):
        refresh.refresh_ratings(*refresh_args)
    refresh.refresh_ratings(*refresh_args)
    assert months.pop(6) == months[6] and months == sorted(set(months))
    assert_matches_sql(
        store.read(refresh.RATINGS), brands_sql.BRAND_RATINGS_REFRESH, awkward_dir
    )


def test_backfill_resumes_only_with_same_extracts(
    spark, awkward_dir, empty_dir, tmp_path
):
    job = streams.stream_active_cohort
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), statement_for(job), awkward_dir
        )
    with pytest.raises(ValueError, match="other inputs"):
        job(spark, empty_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "extract"),
    [
        (streams.stream_partner_visits, "point_postings"),
        (streams.stream_brand_ratings, "point_postings"),
        (streams.stream_daily_brand_visits, "point_postings"),
        (streams.stream_top_merchants, "point_postings"),
        (streams.stream_active_cohort, "quality_activity"),
    ],
)
def test_streams_handle_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, extract
):
    rows = make_edge_case_rows()[extract]
    random.Random(0).shuffle(rows)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_file_and_run(part):
        pq.write_table(
            make_extract_table(extract, rows[part::3]), landing_dir / f"{part}.parquet"
        )
        # Backdate each file's modification time to a month before the previous file's.
        mtime = datetime(2025, 12 - part, 1).timestamp()
        os.utime(landing_dir / f"{part}.parquet", (mtime, mtime))
        return job(spark, awkward_dir, str(tmp_path), str(landing_dir))

    for part, committed in enumerate([True, False]):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_at_next_commit(patch, committed)
            land_file_and_run(part)
    assert_matches_sql(land_file_and_run(2), statement_for(job), awkward_dir)


def test_partitioned_extract_is_streamed_in_place(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "extracts"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("quality_activity.*")
    )
    status_df = spark.read.parquet(f"{awkward_dir}/quality_activity.parquet")
    status_df.write.partitionBy("activity_period").parquet(
        f"{input_dir}/quality_activity.parquet"
    )
    for job in streams.stream_active_cohort, members.latest_snapshot:
        assert_matches_sql(job(spark, str(input_dir)), statement_for(job), awkward_dir)


def test_new_month_replaces_streamed_cohort(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "extracts",
        account_balance=[(member, 0) for member in (1, 2, 3)],
        enrollment=[(member, 0, True, True, True) for member in (1, 2, 3)],
        member_attributes=[(member, True, True, 0, 0) for member in (1, 2, 3)],
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    steps = [
        ([(1, None, True)], []),
        ([(1, 202501, True), (4, 202501, True)], [(1, 202501)]),
        ([(None, 202502, None)], []),
        ([(2, 202501, True), (3, 202502, True)], [(3, 202502)]),
        ([(3, 202502, False), (1, 202502, True)], [(1, 202502), (3, 202502)]),
    ]
    for step, (updates, expected) in enumerate(steps):
        rows = [
            (member, month, None, None, None, active)
            for member, month, active in updates
        ]
        pq.write_table(
            make_extract_table("quality_activity", rows),
            landing_dir / f"{step}.parquet",
        )
        cohort_df = streams.stream_active_cohort(
            spark, input_dir, str(tmp_path), str(landing_dir)
        )
        assert_same_rows(cohort_df, expected)


def test_each_landed_file_is_ingested_exactly_once(
    spark, empty_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = POSTING_LINES[-1]
    valid_line = POSTING_LINES[0]

    def land_file_and_run(name):
        (landing_dir / name).write_bytes(
            "\r\n".join([header, valid_line, "", header, valid_line]).encode()
        )
        return streams.stream_extract_ingest(
            spark, empty_dir, str(tmp_path), str(landing_dir)
        )

    for name, committed in ("c.csv", True), ("a b+.csv", False):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_at_next_commit(patch, committed)
            land_file_and_run(name)
    latest_timestamp = datetime(2025, 1, 2, 3, 4, 5)
    expected = [
        (name, 2, 2, latest_timestamp) for name in ("a b+.csv", "b.csv", "c.csv")
    ]
    assert_same_rows(land_file_and_run("b.csv"), expected)
