"""Test that every job with an exact result matches its reference SQL statement."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.cli import all_jobs
from patronage.plans import (
    brands_sql,
    matrices_sql,
    members_sql,
    merchants_sql,
    neighbors_sql,
    postings_sql,
    streams_sql,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, session_settings

MAX_CONCURRENT_JOBS = 6

# Unless listed here, a job's reference SQL is the constant named after it in `<module>_sql`.
SHARED_STATEMENTS = {
    "earn_transactions": merchants_sql.EARN_TRANSACTIONS,
    "neighbors_by_measure": neighbors_sql.NEIGHBORS_BY_MEASURE,
    "sorted_postings_export": postings_sql.SORTED_POSTINGS,
    "stream_active_cohort": members_sql.DATED_COHORT,
    "stream_brand_ratings": brands_sql.RATED_VISITS,
    "stream_daily_brand_visits": streams_sql.DAILY_BRAND_VISITS,
    "stream_extract_ingest": streams_sql.LOAD_REPORT,
    "stream_partner_visits": brands_sql.PARTNER_VISITS,
    "stream_top_merchants": merchants_sql.TOP_MERCHANTS,
    "triplet_sink": matrices_sql.SPLIT_ROWS,
    "visit_shares": brands_sql.VISIT_SHARES,
    "visit_totals": brands_sql.VISIT_TOTALS,
}


def statement_for(job):
    sql_module = f"{job.__module__}_sql"
    if (
        job.__name__ in SHARED_STATEMENTS
        or importlib.util.find_spec(sql_module) is None
    ):
        return SHARED_STATEMENTS.get(job.__name__)
    return getattr(importlib.import_module(sql_module), job.__name__.upper(), None)


EXACT_JOBS = list(filter(statement_for, all_jobs().values()))


def check(spark, job, folder):
    assert_matches_sql(job(spark, folder), statement_for(job), folder)


@pytest.fixture(scope="class")
def checks(request, spark):
    """Run a test class's jobs concurrently, since query planning dominates on small inputs."""
    folder = request.getfixturevalue(request.cls.extracts)
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    jobs = [test.callspec.params["job"] for test in selected_tests]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        yield {job: pool.submit(check, spark, job, folder) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
class Comparison:
    settings = {}

    def test_job_matches_reference_sql(self, checks, job):
        checks[job].result()


class TestOnTheSample(Comparison):
    extracts = "data_dir"


class TestOnAwkwardRowsWithoutBroadcasts(Comparison):
    extracts = "awkward_dir"
    settings = LARGE_DATA_SETTINGS


class TestOnEmptyExtracts(Comparison):
    extracts = "empty_dir"
