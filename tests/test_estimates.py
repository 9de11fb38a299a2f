from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from patronage.plans import merchants, merchants_sql, postings
from patronage.programme import estimates
from tests.support import collect_sorted_rows, run_sql

parametrize_extracts = pytest.mark.parametrize(
    "extracts", ["data_dir", "awkward_dir", "empty_dir"]
)


def assert_top_k_within_tolerance(estimates_df, counts, limit):
    rows = sorted(
        collect_sorted_rows(estimates_df),
        key=lambda row: (-row[2], row[1] is None, row[1] or ""),
    )
    assert [row[0] for row in rows] == list(range(1, min(limit, len(counts)) + 1))
    tolerance = ceil(sum(counts.values()) / 10_000)
    top_k_counts = {name: counts[name] for _, name, _ in rows}
    assert all(abs(estimate - counts[name]) <= tolerance for _, name, estimate in rows)
    max_omitted_count = max(
        (n for name, n in counts.items() if name not in top_k_counts), default=0
    )
    assert max_omitted_count <= min(top_k_counts.values(), default=0) + 2 * tolerance


@parametrize_extracts
def test_top_merchants_are_within_the_error_bound(spark, request, extracts):
    folder = request.getfixturevalue(extracts)
    exact_sql = f"SELECT merchant_name, count(*) FROM ({merchants_sql.NAMED_EARNINGS}) GROUP BY ALL"
    counts = dict(collect_sorted_rows(run_sql(exact_sql, folder)))
    assert_top_k_within_tolerance(
        merchants.approx_top_merchants(spark, folder), counts, 150
    )


@pytest.mark.parametrize("common_name", ["nullif(string(id % 40), '0')", "string(-id)"])
def test_top_names_when_cardinality_exceeds_sketch_capacity(spark, common_name):
    """Covers input with heavy hitters (including a null name) and input without any."""
    names_df = spark.range(400_000).selectExpr(
        f"if(id % 4 = 0, {common_name}, 'n' || id) description"
    )
    counts = dict(collect_sorted_rows(names_df.groupBy("description").count()))
    assert_top_k_within_tolerance(
        estimates.estimate_top_names(names_df, [], limit=10), counts, 10
    )


@parametrize_extracts
def test_reach_approximates_distinct_member_count(spark, request, extracts):
    folder = request.getfixturevalue(extracts)
    exact_sql = f"""
        SELECT merchant_name, coalesce(year(point_ts) * 100 + month(point_ts), 0),
               count(*), count(DISTINCT member_id)
        FROM ({merchants_sql.NAMED_EARNINGS}) WHERE description NOT NULL AND point_ts NOT NULL
        GROUP BY merchant_name, ROLLUP (year(point_ts) * 100 + month(point_ts))
    """
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(exact_sql, folder))
    }
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(merchants.approx_merchant_reach(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_reach_is_accurate_at_high_cardinality(spark):
    visits_df = spark.range(300_000).selectExpr(
        "id DIV 2 AS member_id",
        "'SHOP' AS description",
        "make_timestamp_ntz(2025, int(id % 3) + 1, 1, 0, 0, 0) AS point_ts",
    )
    reach_df = estimates.estimate_member_reach(visits_df, []).select(
        "visit_month", "estimated_members"
    )
    expected = {0: 150_000, 202501: 100_000, 202502: 100_000, 202503: 100_000}
    assert dict(reach_df.collect()) == pytest.approx(expected, rel=0.03)


@parametrize_extracts
def test_percentiles_are_observed_counts_within_rank_tolerance(
    spark, request, extracts
):
    folder = request.getfixturevalue(extracts)
    exact_sql = (
        f"SELECT count(*) FROM ({merchants_sql.EARN_TRANSACTIONS}) GROUP BY member_id"
    )
    counts = sorted(
        count for (count,) in collect_sorted_rows(run_sql(exact_sql, folder))
    )
    rows = sorted(postings.approx_activity_quantiles(spark, folder).collect())
    assert tuple(row.pct for row in rows) == (estimates.PERCENTILES if counts else ())
    for pct, n_members, value in rows:
        min_rank = bisect_left(counts, value) + 1
        max_rank = bisect_right(counts, value)
        tolerance = n_members / 1000 + 1
        assert n_members == len(counts) and min_rank <= max_rank
        assert min_rank - tolerance <= n_members * pct / 100 <= max_rank + tolerance
