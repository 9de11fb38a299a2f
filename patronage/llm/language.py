"""Language identification using kernel ridge regression with a string kernel.

The Nyström method restricts each language's one-vs-rest function to a combination of kernel
values at a few landmark texts. Tasks accumulate the normal equations, whose size depends only on
the number of landmarks. Scoring is one pass of matrix products over full texts, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.llm.kernels import string_kernel
from patronage.llm.kernels.string_kernel import NgramHasher
from patronage.workspace import checkpoint_with_size

UNDETERMINED_LANGUAGE = "und"
_EXAMPLES_PER_TASK = 250
_OVERSAMPLING_FACTOR = 1.5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose weights are the landmark features times their coefficients."""

    languages: list[str]
    weights: np.ndarray
    spectrum: NgramHasher

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = 1000,
        n_landmarks: int = 256,
        ridge: float = 1e-3,
        spectrum: NgramHasher = NgramHasher(),
    ) -> Self:
        """Train a model using only the `text` and `lang` columns.

        Up to `examples_per_language` distinct texts per language are sampled by hash and used in
        full, so duplicate rows count once. A landmark is one window at any offset in a sampled
        text. Rows with a null language or no letters are ignored, and empty input gives a model
        with no languages. The number of languages must not exceed `n_landmarks`.
        """
        valid_docs = docs.filter(F.col("lang").isNotNull() & _has_letter())
        texts = valid_docs.select("lang", frames.utf8_bytes().alias("content"))
        counts = texts.groupBy("lang").agg(F.approx_count_distinct("content"))
        n_texts = dict(counts.orderBy("lang").limit(n_landmarks + 1).collect())
        languages = list(n_texts)
        if len(languages) > n_landmarks:
            raise ValueError(
                f"{n_landmarks} landmarks are too few for so many languages"
            )
        if not languages:
            return cls([], np.zeros((1 << spectrum.bits, 1), np.float32), spectrum)

        examples, size = checkpoint_with_size(
            _sample_examples(texts, n_texts, examples_per_language)
        )
        n_starts = F.greatest(F.length("content") - spectrum.window_bytes, F.lit(0)) + 1
        start = F.pmod(F.hash("content"), n_starts) + 1
        window = F.substring("content", start, spectrum.window_bytes)
        landmark_rows = (
            examples.orderBy("draw", "lang").limit(n_landmarks).select(window)
        )
        landmarks = sorted(bytes(row[0]) for row in landmark_rows.collect())
        label = F.array_position(F.lit(languages), F.col("lang")) - 1
        labelled = examples.select("content", label.alias("label"))
        partials = labelled.repartition(
            1 + size.n_rows // _EXAMPLES_PER_TASK
        ).mapInArrow(
            partial(string_kernel.moments, spectrum, landmarks, len(languages)),
            string_kernel.MOMENTS_SCHEMA,
        )
        sums = (
            partials.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        gram, targets = np.hsplit(
            sums["value"].to_numpy().reshape(len(landmarks), -1), [len(landmarks)]
        )
        basis = spectrum.landmark_features(landmarks)
        coefficients = np.linalg.lstsq(
            gram + ridge * (basis @ basis.T), targets, rcond=1e-10
        )[0]
        return cls(languages, basis.T @ coefficients.astype(np.float32), spectrum)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and a `score` from 0 to 1, replacing any columns with those names.

        Only `text` is read, without truncation. The result is `und` with score 0 if the text is
        null or has no letters, or if the model has no languages. Ties are broken by language name.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        spectrum = self.spectrum
        prediction = frames.apply_arrow_kernel(
            lambda texts: string_kernel.classify(spectrum, weights.value, texts),
            string_kernel.SCORE_TYPE,
            frames.utf8_bytes(),
        )
        language = F.lit(self.languages or [UNDETERMINED_LANGUAGE])[prediction.label]
        detected = F.struct(
            language.alias("lang_pred"), prediction.score.alias("score")
        )
        fallback = F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return frames.with_struct_fields(
            docs, F.when(_has_letter(), detected).otherwise(fallback)
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        allowed_languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to documents in `allowed_languages` (default: all) scoring at least `min_score`.

        Rows are returned unchanged. A model with no languages keeps every text that has a letter.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        predictions = self.predict(frames.wrap_row(docs, text=F.col("text")))
        is_allowed = F.col("lang_pred").isin(allowed_languages or self.languages)
        return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
            "row.*"
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_examples(
    texts: DataFrame, n_texts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample each language, prefiltering by hash to just over its quota to limit the shuffle."""
    fractions = [_OVERSAMPLING_FACTOR * per_language / n for n in n_texts.values()]
    fraction = F.map_from_arrays(F.lit(list(n_texts)), F.lit(fractions))[F.col("lang")]
    sample_hash = F.xxhash64("content") / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_hash))
    sampled = texts.filter(sample_hash <= fraction).distinct().withColumn("draw", rank)
    return sampled.filter(F.col("draw") <= per_language)
