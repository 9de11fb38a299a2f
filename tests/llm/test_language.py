import numpy as np
import pyarrow as pa
import pytest

from patronage.llm.kernels.string_kernel import NgramHasher, classify
from patronage.llm.language import LanguageModel
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ALPHABETS = {"aa": "aeinrst", "bb": "aeklmou", "cc": "éaeiçlr"}


def make_samples(seeds):
    return [
        (n, generate_text(n, 5 + n % 40, alphabet), lang)
        for n in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, make_samples(range(80)) + make_edge_case_documents())
    )
    return LanguageModel.fit(docs, examples_per_language=60, n_landmarks=30)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = [b"banana", b"a", b"", b"Bandana band"]
    ngrams = [
        {t.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(t))} for t in texts
    ]
    features = NgramHasher(longest_gram=3).landmark_features(texts)
    expected = [
        [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for a in ngrams] for b in ngrams
    ]
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-6)


def test_long_text_score_averages_equal_sized_windows():
    hasher = NgramHasher(bits=10, window_bytes=64)
    weights = np.random.default_rng(0).normal(0.05, 1, (1 << 10, 3))
    texts = [
        generate_text(n, n_words).encode() for n, n_words in enumerate([3, 40, 900, 11])
    ]
    for text, prediction in zip(
        texts, classify(hasher, weights, pa.array(texts)).to_pylist()
    ):
        size, n = len(text), -(-len(text) // 64)
        windows = [text[i * size // n : (i + 1) * size // n] for i in range(n)]
        outputs = np.mean(
            [hasher.landmark_features([w])[0] @ weights for w in windows], axis=0
        )
        score = max(outputs.max(), 0) / (outputs.clip(0).sum() or 1)
        assert prediction == {
            "label": outputs.argmax(),
            "score": pytest.approx(score, abs=1e-4),
        }


def test_ties_resolve_to_first_language():
    weights = np.tile([0.0, 1.0, 1.0], (1 << 10, 1))
    [prediction] = classify(NgramHasher(bits=10), weights, pa.array([b"a"])).to_pylist()
    assert prediction == {"label": 1, "score": 0.5}


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    rows = make_samples(range(5))
    model = LanguageModel.fit(documents(spark, rows), ridge=0.5)
    features = model.spectrum.landmark_features([row[1].encode() for row in rows])
    kernel = features @ features.T
    targets = np.tile(np.eye(3), (5, 1))
    expected = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(15), targets)
    assert features @ model.weights == pytest.approx(expected, abs=1e-3)


def test_classifies_unseen_documents_using_full_text(spark, model):
    mixed_text = generate_text(0, 1000, ALPHABETS["aa"]) + generate_text(
        0, 30_000, ALPHABETS["bb"]
    )
    rows = [*make_samples(range(100, 200)), (0, mixed_text, "bb")]
    predictions = model.predict(documents(spark, rows)).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_landmarks_are_sampled_from_full_text(spark):
    """All texts share a long header, so landmarks sampled from it cannot separate the languages."""
    header = generate_text("notice", 400)
    rows = [
        (n, header + generate_text(n, 4000, ALPHABETS[lang]), lang)
        for n, _, lang in make_samples(range(4))
    ]
    model = LanguageModel.fit(documents(spark, rows))
    predictions = model.predict(
        documents(spark, make_samples(range(130, 140)))
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    valid_rows = make_samples([300]) * 2
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (1, "12 345 !?"), *valid_rows])
    )
    for row in model.predict(docs).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    identified = model.keep_identified(docs).filter("doc_id < 904")
    assert_same_rows(identified, docs.filter("doc_id = 300"))


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, "123", "aa")]])
def test_no_usable_training_data(spark, rows):
    docs = documents(spark, rows)
    model = LanguageModel.fit(docs)
    assert_same_rows(
        model.predict(docs).select("lang_pred", "score"), [("und", 0.0)] * len(rows)
    )
    assert model.keep_identified(docs).count() == len(rows) // 2
