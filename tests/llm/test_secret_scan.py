"""All keys and passwords in this module are fake test data."""

import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from math import erfc, exp, factorial, floor, log, log10, sqrt
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from patronage.llm import randomness
from patronage.llm.array_functions import cumulative_sums
from patronage.llm.secret_scan import (
    compute_rejection_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
FAKE_SECRET = "q7Zk2LmX9vRt4BwY8cNf3HjD"
STRUCTURED_TOKENS = [
    "AbstractSingletonProxyFactoryBean2",
    "abcdefghijklmnopqrstuvwxyz0123",
    "x1x1x1x1x1x1x1x1x1x1x1x1x1",
    "report_2024q3_final_version_for_print",
    "usr/local/lib/python3/site/packages",
]


def find_pattern_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def random_keys(encoding, length, count):
    rng = random.Random(0)
    alphabet = "".join(randomness.ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def reference_p_value(token, encoding):
    """Compute the combined p-value of the randomness tests using textbook formulas and exact normal tails."""
    char_classes = randomness.ENCODINGS[encoding]
    n = len(token)
    alphabet = "".join(char_classes)

    def chi_square(categories):
        counts = [
            (sum(map(token.count, chars)), n * len(chars) / len(alphabet))
            for chars in categories
        ]
        return sum(
            (observed - expected) ** 2 / expected for observed, expected in counts
        )

    def upper_tail(statistic, dof):
        variance = 2 / (9 * dof)
        z = ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / sqrt(variance)
        return erfc(z / sqrt(2)) / 2

    def serial_correlation_z(values):
        return sum(a * b for a, b in pairwise(values)) / sqrt(n - 1)

    mean = (len(alphabet) - 1) / 2
    stddev = sqrt((len(alphabet) ** 2 - 1) / 12)
    standardized = [(alphabet.index(character) - mean) / stddev for character in token]
    runs_z = serial_correlation_z([(value > 0) - (value < 0) for value in standardized])
    residual_z = (serial_correlation_z(standardized) - 0.75 * runs_z) / sqrt(
        1 - 0.75**2
    )
    p_values = [
        upper_tail(chi_square(char_classes), len(char_classes) - 1),
        upper_tail(
            chi_square(alphabet) - chi_square(char_classes),
            len(alphabet) - len(char_classes),
        ),
        *(erfc(abs(z) / sqrt(2)) for z in (runs_z, residual_z)),
    ]
    neg_log_sum = -sum(map(log, p_values))
    return exp(-neg_log_sum) * sum(neg_log_sum**k / factorial(k) for k in range(4))


def compute_p_values(spark, tokens, encoding):
    df = documents(spark, list(enumerate(tokens)))
    return dict(
        df.select(
            "text", randomness.randomness_p_value(F.col("text"), F.lit(encoding))
        ).collect()
    )


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_p_values_match_python_reference(spark, encoding):
    keys = random_keys(encoding, 20, 100) + random_keys(encoding, 90, 100)
    tokens = [
        *keys,
        *("".join(sorted(key)) for key in keys),
        *(key[:8] * 4 for key in keys),
    ]
    expected = {token: reference_p_value(token, encoding) for token in tokens}
    assert compute_p_values(spark, tokens, encoding) == pytest.approx(
        expected, rel=0.02, abs=1e-4
    )


def test_rejection_threshold_matches_benjamini_hochberg_reference(spark):
    keys = random_keys("base62", 24, 400)
    tokens = {"aZ0" + key[: 6 + n % 19].ljust(24, key[0]) for n, key in enumerate(keys)}
    p_values = compute_p_values(spark, tokens, "base62").values()
    buckets = sorted(
        (floor(-20 * log10(max(p, 1e-12))) for p in p_values), reverse=True
    )
    rejected = [
        b
        for rank, b in enumerate(buckets, 1)
        if 10 ** (-b / 20) <= rank / len(buckets) / 100
    ]
    thresholds = compute_rejection_thresholds(
        documents(spark, list(enumerate([*tokens] * 2))), 20, 0.01
    )
    assert 0 < len(rejected) < len(tokens) and thresholds == {"base62:4": min(rejected)}


def test_pattern_spans_match_brute_force(spark):
    parts = [
        "PassWord",
        "api_key",
        "token",
        "ſecret",
        " ",
        "=",
        ":",
        "'",
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["0123456789AB", "0123456789ab", "12345", "x", "token = ", "AKIA01234567"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(300)]
    rows += [*make_edge_case_documents(), (999, "é token=abcdef " * 5000)]
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            tuple(s) for s in row.secrets if s.kind != "random"
        ] == find_pattern_spans(row.text)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_p_values_of_random_keys_are_approximately_uniform(spark, encoding):
    keys_df = documents(spark, list(enumerate(random_keys(encoding, 40, 2000))))
    p_values = keys_df.select(
        randomness.randomness_p_value(F.col("text"), F.lit(encoding))
    ).toArrow()[0]
    assert 0.42 < (p_values.to_numpy() < 0.5).mean() < 0.58
    assert (p_values.to_numpy() < 0.01).mean() < 0.02


def test_detects_random_keys_and_ignores_structured_tokens(spark):
    keys = random_keys("base64", 40, 150) + random_keys("base36", 24, 150)
    rows = list(
        enumerate(
            f"see {token}." for token in [*keys, *STRUCTURED_TOKENS, "w" * 40, "1" * 22]
        )
    )
    flagged = find_secrets(documents(spark, rows)).where("size(secrets) > 0").collect()
    assert len(flagged) >= 0.98 * len(keys)
    assert all(
        row.text[row.secrets[0].start : row.secrets[0].end] in keys for row in flagged
    )


def test_detects_keys_after_prefixes_and_in_paths_but_ignores_plain_paths(spark):
    rng = random.Random(0)
    keys_by_prefix = {
        "demo_live_": random_keys("base62", 32, 100),
        "example/v2/hooks/": random_keys("base62", 24, 100),
        "key-": random_keys("upper_hex", 32, 100),
        "session_": [
            str(UUID(int=rng.getrandbits(128), version=4)) for _ in range(100)
        ],
    }
    rows = [
        (len(key), f"é {prefix}{key}", prefix)
        for prefix in keys_by_prefix
        for key in keys_by_prefix[prefix]
    ]
    rows += [(0, f"docs/v2/{token}/index", "plain") for token in STRUCTURED_TOKENS]
    rows.append((0, "ab1/" * 50_000, "plain"))
    n_detected = Counter()
    for row in (
        find_secrets(documents(spark, rows)).where("size(secrets) > 0").collect()
    ):
        [span] = row.secrets
        n_detected[row.lang] += span.start <= len(
            row.text
        ) - row.doc_id and span.end == len(row.text)
    assert (
        n_detected.keys() == keys_by_prefix.keys() and min(n_detected.values()) >= 90
    ), n_detected


def test_thresholds_depend_on_fraction_of_structured_tokens_per_family(spark):
    structured = [f"x1x1x1x1x1x1x1x1x1x1x{n}" for n in range(300)]
    tokens = [
        *structured,
        *random_keys("base36", 24, 10),
        "x1" * 20,
        *random_keys("base36", 40, 300),
    ]
    thresholds = compute_rejection_thresholds(
        documents(spark, list(enumerate(tokens))), 20, 0.01
    )
    assert thresholds["base36:4"] < thresholds["base36:5"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"😀 token={'ab12' * 8}﻿ and {FAKE_SECRET}": "😀 #﻿ and #",
        "AKIA" + "0" * 30 + "abc!": "#!",
        "password: hunter2 secret=short": "# secret=short",
    }
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(cases), *make_edge_case_documents()])
    )
    expected = [
        (row[0], cases.get(row.text, row.text), *row[2:]) for row in docs.collect()
    ]
    assert_same_rows(redact_secrets(docs, mask="#"), expected)


def test_redaction_handles_empty_input_and_uses_no_python_udfs(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()
    plan = physical_plan(redact_secrets(documents(spark, [(1, FAKE_SECRET)])))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_cumulative_sums_across_blocks(spark):
    sums = (
        spark.range(1)
        .select(cumulative_sums(F.sequence(F.lit(1), F.lit(700))))
        .first()[0]
    )
    assert sums == list(accumulate(range(1, 701)))
