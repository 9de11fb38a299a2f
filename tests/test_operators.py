from hashlib import md5
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.operators import draws
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import dense_ids, number_rows, with_running_totals
from patronage.operators.selection import keep_first, intersect_keys
from patronage.operators.top_matches import Tiles
from patronage.workspace import get_conf_bytes
from tests.support import assert_same_rows, physical_plan, session_settings


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided_facts(spark):
    """Return skewed facts: a third are duplicates with one hot key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 30_000, numPartitions=24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, lopsided_facts, how, null_safe, limit):
    rows = [(7, "a"), (7, "b"), (None, "none"), (1, "c"), (1, "c"), (-1, "unused")]
    dim_df = spark.createDataFrame(rows, "key bigint, value string")
    condition = F.expr("key <=> other" if null_safe else "key = other")
    expected_df = lopsided_facts.join(
        dim_df.toDF("other", "value"), condition, how
    ).drop("other")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            Lookup(dim_df, "key", null_safe=null_safe).join(lopsided_facts, how),
            expected_df,
        )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_spreads_hot_keys_across_partitions(spark, lopsided_facts):
    dim_df = spark.range(500).toDF("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert (
            largest_partition_share(lopsided_facts.join(dim_df, "key", "left")) > 0.33
        )
        assert (
            largest_partition_share(Lookup(dim_df, "key").join(lopsided_facts, "left"))
            < 0.12
        )


def test_lookup_broadcasts_by_byte_size_not_row_count(spark, lopsided_facts):
    def build_join(text_length):
        dim_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return Lookup(dim_df, "key").join(lopsided_facts, "left")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == 2048
        assert "SortMergeJoin" not in physical_plan(build_join(5))
        assert "SortMergeJoin" in physical_plan(build_join(500))


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_span_partitions(spark):
    df = spark.range(2_000).selectExpr("hash(id) AS value", "id % 7 AS weight")
    sorted_rows = sorted(map(tuple, df.collect()), reverse=True)

    numbered_df = number_rows(df, [F.desc("value")], "position", start=11)
    assert_same_rows(
        numbered_df, [(*row, i) for i, row in enumerate(sorted_rows, start=11)]
    )
    assert largest_partition_share(numbered_df) < 0.25

    totals_df = with_running_totals(df, [F.desc("value")], so_far=F.col("weight"))
    expected_totals = accumulate(weight for _, weight in sorted_rows)
    assert_same_rows(
        totals_df, [(*row, total) for row, total in zip(sorted_rows, expected_totals)]
    )


def test_dense_ids_follow_byte_order_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(n,) for n in ["b", None, "🙂", "B", "ｚ", "b"]], "name string"
    )
    expected = [("B", 1), ("b", 2), ("ｚ", 3), ("🙂", 4), (None, 5)]
    assert_same_rows(dense_ids(df, "name", "id"), expected)


def test_keep_first_does_not_fill_nulls_from_later_rows(spark):
    rows = [(3, 1, "late"), (1, 1, None), (2, None, "a"), (4, None, "b")]
    df = spark.createDataFrame(rows, "place int, code int, brand string")
    deduplicated_df = keep_first(df, "code", ["place"], n=F.count("*"))
    assert_same_rows(deduplicated_df, [(1, 1, None, 2), (2, None, "a", 2)])


def test_intersect_keys_ignores_duplicates_and_nulls(spark):
    key_lists = [1, 1, 2, None], [1, 3, 3, 3, None], [1, 2, None]
    dfs = [
        spark.createDataFrame([(key,) for key in keys], "key int") for keys in key_lists
    ]
    assert_same_rows(intersect_keys("key", *dfs), [(1,)])


@pytest.mark.parametrize("size", [0, 1, 12_345, 19_999, 25_000])
def test_exact_sample_selects_lowest_hashes(spark, monkeypatch, size):
    monkeypatch.setattr(draws, "SORTABLE_TICKETS", 1)
    df = spark.range(20_000)
    is_sampled = draws.build_exact_sample_filter(
        df, draws.ticket(3, "id"), lambda n_rows: size
    )
    expected = sorted(
        range(20_000), key=lambda key: md5(f"3:{key}".encode()).hexdigest()
    )[:size]
    assert_same_rows(df.filter(is_sampled), [(key,) for key in expected])


def test_tile_results_are_streamed_without_buffering(spark):
    def kernel(targets, candidates):
        baseline = pa.total_allocated_bytes()
        for _ in range(40):
            yield pa.table(
                {
                    "held": [pa.total_allocated_bytes() - baseline],
                    "load": [bytes(10**6)],
                }
            )

    df = spark.range(1).selectExpr("0 AS tile", "id")
    result_df = Tiles(df, df, 1).apply(kernel, "held bigint, load binary")
    n_results, peak_bytes = result_df.selectExpr("count(*)", "max(held)").first()
    assert n_results == 40 and peak_bytes < 5 * 10**6


def test_kernel_receives_all_targets_and_candidates_of_tile(spark):
    """Tiles spanning several Arrow batches arrive complete. One-sided tiles 0 and 3 are skipped."""

    def kernel(targets, candidates):
        n_null = candidates["value"].null_count
        yield pa.table({"ids": [sorted(targets["id"].to_pylist())], "n_null": [n_null]})

    targets_df = spark.range(30).selectExpr("int(id % 3) AS tile", "id")
    candidates_df = spark.range(21).selectExpr(
        "int(1 + id % 3) AS tile", "double(NULL) AS value"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result_df = Tiles(targets_df, candidates_df, 4).apply(
            kernel, "n_null long, ids array<long>, x int"
        )
        expected = [(7, list(range(tile, 30, 3)), None) for tile in (1, 2)]
        assert sorted(map(tuple, result_df.collect())) == expected
