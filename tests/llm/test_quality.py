import random
import re
from collections import Counter
from string import printable

import numpy as np
import zstandard

from patronage.llm.kernels.text_measures import WORD_COUNTS
from patronage.llm.quality import (
    PROSE_BANDS,
    CompressionBand,
    fit_bands,
    evaluate_quality,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def generate_natural_text(seed, n_words):
    return " ".join(
        random.Random(seed).choices(generate_text(0, 600).split(), k=n_words)
    )


def brute_force(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def reference_fault(data):
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    lengths, *limits = zip(*PROSE_BANDS)

    def detect_fault(chunk):
        low, high = (
            np.interp(np.log(len(chunk)), np.log(lengths), bound) for bound in limits
        )
        ratio = len(compress(chunk)) / len(chunk)
        return (
            "repetitive" if ratio < low else "incompressible" if ratio > high else None
        )

    chunks = [data[: start + 2048][-2048:] for start in range(0, len(data), 2048)]
    n_outliers = sum(detect_fault(chunk) is not None for chunk in chunks)
    return detect_fault(data) or (
        "odd_chunks" if n_outliers > 0.3 * len(chunks) else None
    )


def test_compression_faults_match_python_reference(spark):
    fillers = generate_text(1, 3000, printable[:94]), "spam " * 4000
    sizes = 10, 90, 700, 2048, 5000, 12_000
    texts = [
        generate_natural_text(n, n // 6) + filler[:m]
        for n in sizes
        for m in sizes
        for filler in fillers
    ]
    results = evaluate_quality(documents(spark, list(enumerate(texts)))).collect()
    assert all(
        row.compression_fault == reference_fault(row.text.encode()) for row in results
    )
    assert len({row.compression_fault for row in results}) == 4


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é#\n", "\n", " \r\n", "<x> ", "abcdefghijklmnopq\t"]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(200)
    ] + make_edge_case_documents()
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[name] for name in WORD_COUNTS) == brute_force(row.text or "")
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.compression_fault is None)
        assert row.words == "theirs"


def test_compression_filter_rejects_junk_that_passes_word_rules(spark):
    noise = generate_text(1, 1500, printable[:94])
    expected_faults = {
        "I am at a bar, so do go on in.": None,
        generate_natural_text(1, 12): None,
        generate_natural_text(2, 300): None,
        generate_natural_text(3, 20_000): None,
        generate_natural_text(4, 9000) + noise: None,
        " ".join(f"{'spam' * 20}{n}" for n in range(100)): "repetitive",
        noise: "incompressible",
        generate_natural_text(5, 1500) + noise: "odd_chunks",
    }
    for row in evaluate_quality(
        documents(spark, list(enumerate(expected_faults)))
    ).collect():
        assert (row.base_failed, row.compression_fault) == (
            False,
            expected_faults[row.text],
        )


def test_very_short_texts_use_exact_compression_ratio(spark):
    expected_faults = {generate_natural_text(0, 30)[:n]: None for n in range(1, 64)} | {
        "z" * 50: "repetitive"
    }
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    for row in evaluate_quality(
        documents(spark, list(enumerate(expected_faults)))
    ).collect():
        assert row.ratio == len(compress(row.text.encode())) / len(row.text)
        assert row.compression_fault == expected_faults[row.text]


def test_ratio_limits_are_length_dependent_and_inclusive(spark):
    docs = documents(spark, [(1, generate_natural_text(0, 200)[:1000])])
    ratio = evaluate_quality(docs).first().ratio

    def is_kept(*bands):
        return evaluate_quality(docs, bands).first().kept

    assert is_kept(CompressionBand(1000, ratio, ratio))
    assert is_kept(
        CompressionBand(100, ratio + 0.1, 2), CompressionBand(10_000, ratio - 0.11, 2)
    )
    assert not is_kept(
        CompressionBand(100, ratio + 0.1, 2), CompressionBand(10_000, ratio - 0.09, 2)
    )


def interpolate_limits(bands, n_bytes):
    lengths, *limits = zip(*bands)
    return np.array(
        [np.interp(np.log(n_bytes), np.log(lengths), bound) for bound in limits]
    )


def test_fitted_band_matches_python_reference(spark):
    # Use one text per length bin of the band around 2,048 bytes, so all texts have equal weight.
    lengths = [int(2 ** (11 + (n + 0.5) / 64)) for n in range(-16, 16)]
    texts = [generate_natural_text(n, 900)[:n] for n in lengths]
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    q1, q3 = np.quantile(
        [len(compress(t.encode())) / len(t) for t in texts], [0.25, 0.75]
    )
    iqr_bounds = np.array([q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)])
    expected = (32 * iqr_bounds + 10 * interpolate_limits(PROSE_BANDS, 2048)) / 42
    bands = fit_bands(documents(spark, list(enumerate(texts))), fence=2, tolerance=0)
    assert np.allclose(interpolate_limits(bands, 2048), expected, atol=0.003)


def test_fitted_bands_reject_heavily_duplicated_padded_text(spark):
    clean = [generate_natural_text(n, 2000)[: 3000 + 10 * n] for n in range(300)]
    # Synthetic low-quality text: prose with symbols after every word, as near and exact duplicates.
    padded = generate_natural_text(0, 2000).replace(" ", "#### ")[:4000]
    texts = clean + [f"{padded} {n % 200}" for n in range(600)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (900, None), (901, "")])
    )
    assert evaluate_quality(docs).filter("kept").count() == len(texts)
    accepted_rows = (
        evaluate_quality(docs, fit_bands(docs)).filter("kept").select("text").collect()
    )
    assert sorted(row.text for row in accepted_rows) == sorted(clean)


def test_fitting_on_edge_case_rows_does_not_widen_bands(spark):
    for band in fit_bands(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    ):
        low, high = interpolate_limits(PROSE_BANDS, band.n_bytes)
        assert low - 1e-9 <= band.low < band.high <= high + 1e-9


def test_empty_input(spark):
    bands = fit_bands(documents(spark, []))
    lengths = np.geomspace(1, 1e6, 100)
    assert np.allclose(
        interpolate_limits(bands, lengths), interpolate_limits(PROSE_BANDS, lengths)
    )
    assert evaluate_quality(documents(spark, []), bands).isEmpty()
