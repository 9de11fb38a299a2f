from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import mixing
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def corpus():
    sources = ["big"] * 30 + ["Zed"] + ["mid"] * 6 + ["é"] * 3
    return [(n, "w " * (n % 23), None, sources[n % 40]) for n in range(1000, 21_000)]


def test_source_targets_are_capped_redistributed_and_met(spark):
    docs = documents(spark, corpus())
    plan_rows = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, (5, 2, 1))
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        assert row.size == len(row.text.split()) and 0 <= row.copies <= 3
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    remainder = sizes.total() - 3 * sizes["Zed"] - 3 * sizes["é"]
    targets = {
        "Zed": 3 * sizes["Zed"],
        "big": remainder * 2 / 3,
        "mid": remainder / 3,
        "é": 3 * sizes["é"],
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert all(
        abs(sampled_sizes[source] - target) <= 11 for source, target in targets.items()
    )


def test_threshold_sampling_matches_sorted_cumulative_sum(spark):
    rows = [
        (n, text, None, None if source == "mid" else source)
        for n, text, _, source in corpus()
    ]
    docs = documents(spark, rows)
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), mixing.document_key()), 64 - mixing.LOT_BITS
    )
    weights = mixing.assign_round_robin_weights(docs, (1, 4, 2, 3))
    assert dict(weights.collect()) == {"Zed": 1, "big": 4, "é": 2, None: 3}
    plan_rows = (
        mixing.plan_mix(docs.withColumn("lot", sample_key), weights)
        .filter("size > 0")
        .collect()
    )
    cumulative_sizes = Counter()
    for row in sorted(plan_rows, key=lambda row: row.lot):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size


def test_document_copies_are_spread_across_output(spark):
    docs = documents(spark, [(n, "a b c") for n in range(3000)], n_partitions=1)
    mixed = mixing.mix(docs, mixing.assign_round_robin_weights(docs, [1]), budget=2)
    order = [row.doc_id for row in mixed.collect()]
    assert (
        len(order) == 6000
        and sum(n in order[i + 1 : i + 11] for i, n in enumerate(order)) < 30
    )


def test_larger_budget_yields_superset_regardless_of_partitioning(spark):
    weights = spark.createDataFrame(
        [("big", 3.0), ("mid", 1.0)], "source string, weight double"
    )

    def count_copies(budget, n_partitions):
        mixed = mixing.mix(
            documents(spark, corpus(), n_partitions), weights, budget=budget
        )
        return Counter(mixed.select("doc_id", "source").collect())

    small = count_copies(0.4, 2)
    repartitioned = count_copies(0.4, 7)
    large = count_copies(1.3, 5)
    assert small == repartitioned and small < large
    assert {row.source for row in large} == {"big", "mid"}


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (1, "", None, "wordless")])
    )
    mixed = mixing.mix(docs, mixing.assign_round_robin_weights(docs, (5, 2)), budget=2)
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed.collect()) == Counter(
        2 * docs.filter("source IS NULL").collect()
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mixing.mix(docs, mixing.assign_round_robin_weights(docs, (1,))).isEmpty()
