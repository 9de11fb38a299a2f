from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm.kernels.run_index import RunLengthBwtIndex, build_suffix_array
from patronage.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXTS = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcabcabcabc"]), max_size=40
).map(lambda parts: b"".join(parts) + b"a")


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            removed[start : start + length] |= data[start : start + length] in seen
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.item)
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id, text] = kept_bytes, [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]
    return [(row[0], *results[row]) for row in rows]


def assert_matches_brute_force(spark, rows, length=100, **options):
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), length, **options
    )
    result = result.select("doc_id", "kept_bytes", "removed_spans")
    assert_same_rows(result, brute_force(rows, length))


@given(TEXTS)
def test_index_runs_and_samples_match_naive_bwt(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    index = RunLengthBwtIndex.build(data)
    run_ends = np.cumsum(index.lengths)
    assert build_suffix_array(data).tolist() == suffix_array
    assert np.repeat(*index[:2]).tolist() == [
        text[start - 1] if start else -1 for start in suffix_array
    ]
    assert index.last_samples.tolist() == [suffix_array[end - 1] for end in run_ends]


@given(TEXTS, st.integers(1, 30))
def test_matching_statistics_return_longest_common_prefix_with_smaller_suffixes(
    text, limit
):
    data = np.frombuffer(text, np.uint8)
    sources, lengths = RunLengthBwtIndex.build(data).matching_statistics(data, limit)
    suffixes = [text[start:] for start in range(len(text) + 1)]
    for suffix, source, length in zip(suffixes, sources, lengths):
        max_lcp = max(
            len(commonprefix([suffix, other])) for other in suffixes if other < suffix
        )
        assert (
            length == min(max_lcp, limit)
            and suffixes[source][:length] == suffix[:length]
        )


def test_repetitive_text_has_few_bwt_runs():
    text = np.frombuffer((generate_text(0, 100) * 200).encode(), np.uint8)
    assert len(RunLengthBwtIndex.build(text).symbols) < len(text) / 100


@pytest.mark.parametrize("length", [100, 7])
def test_remove_repeats_matches_brute_force(spark, length):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 14_000)
    texts = [
        f"{generate_text(2, 20)} {passage}",
        f"<{passage[:99]}>",
        f"[{passage[100:200]}]",
        passage[200:250],
        passage[250:300],
        "z" * 100,
        "y" * 101,
        "é" * 70_000,
        long_text + long_text[30_000:40_000],
        apply_random_edits(long_text, 0, 40),
        "😀" + generate_text(3, 30) + "😁",
        "😁" + generate_text(3, 30) + "😀",
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts, -3), *make_edge_case_documents()], length
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_partitions_preserves_results(spark):
    base_text = generate_text(0, 150)
    rows = [
        (n, f"{generate_text(n, 5)} {apply_random_edits(base_text, n % 700, n % 3)}")
        for n in range(2500)
    ]
    assert_matches_brute_force(spark, rows + [(7, rows[7][1])] * 300, shard_bytes=1)


def test_empty_or_short_input(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, "short")])
