"""Text quality filters based on word counts and compression ratio bounds.

Repetitive text compresses far better than prose, and encoded or random data far worse. Short texts
compress poorly regardless of content, so the bounds depend on length. Evaluation takes one pass
with no shuffle. Fitting the bounds to a corpus takes another pass and shuffles only a histogram.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.llm.kernels import text_measures


class CompressionBand(NamedTuple):
    """Accepted range of compression ratios (compressed / raw size) for a text of `n_bytes`."""

    n_bytes: int
    low: float
    high: float


# Calibrated for zstandard level 3. Lower bounds are about half the ratio of prose. Upper bounds sit
# just below random base64 once texts are long enough to distinguish it from prose. The shortest
# texts only grow when compressed, because of the nine-byte frame overhead.
PROSE_BANDS = (
    CompressionBand(1, 1.00, 10.0),
    CompressionBand(16, 1.00, 1.70),
    CompressionBand(32, 0.75, 1.40),
    CompressionBand(64, 0.50, 1.25),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(256, 0.32, 0.95),
    CompressionBand(512, 0.27, 0.82),
    CompressionBand(1024, 0.23, 0.76),
    CompressionBand(4096, 0.18, 0.72),
    CompressionBand(65536, 0.12, 0.70),
)

# Bins per doubling: of length for the fitted bands and the histogram slices, and of compression
# ratio for the histogram steps.
BANDS_PER_OCTAVE = 2
SLICES_PER_OCTAVE = 64
STEPS_PER_OCTAVE = 256
# A band with this many non-empty histogram cells moves halfway from the prior to its Tukey fences.
PRIOR_CELLS = 10


def evaluate_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 2048,
    max_odd_chunk_share: float = 0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    level: int = 3,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
    repeated 5-grams). `base_failed` flags texts with too few words or too many repeated words.
    `ratio` is the compression ratio of the full text. `compression_fault` is `repetitive` or
    `incompressible` if that ratio is outside its band, `odd_chunks` if too many chunks are outside
    theirs, and null otherwise. Lengths outside the range of `bands` use the nearest band.

    Null text is treated as empty: it has zero counts and a null ratio, and is not kept. Texts are
    never truncated, and ratio bounds are inclusive. Each result depends only on the row's text, so
    duplicate rows get the same result and empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    bands = sorted(bands)
    text_bytes = frames.utf8_bytes()
    compression_kernel = partial(text_measures.compression, level, chunk_bytes)
    metrics_df = frames.wrap_row(
        docs,
        words=frames.apply_arrow_kernel(
            text_measures.word_counts, text_measures.WORD_COUNTS_TYPE, text_bytes
        ),
        packed=frames.apply_arrow_kernel(
            compression_kernel, text_measures.COMPRESSION_TYPE, text_bytes
        ),
    ).select("row", "words.*", "packed.*")

    low, high = _interpolate_ratio_bounds(bands, F.col("n_bytes"))
    chunk_bounds = _interpolate_ratio_bounds(bands, F.lit(chunk_bytes))
    n_outlier_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_bounds))
    )
    compression_fault = (
        F.when(F.col("ratio") < low, "repetitive")
        .when(F.col("ratio") > high, "incompressible")
        .when(
            n_outlier_chunks > max_odd_chunk_share * F.size("chunk_ratios"),
            "odd_chunks",
        )
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return frames.unwrap_row(
        metrics_df,
        *text_measures.WORD_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & compression_fault.isNull()).alias("kept"),
        "ratio",
        compression_fault.alias("compression_fault"),
    )


def fit_bands(
    docs: DataFrame,
    prior: Sequence[CompressionBand] = PROSE_BANDS,
    fence: float = 3.0,
    tolerance: float = 0.08,
    **quality_options: float,
) -> list[CompressionBand]:
    """Narrow the `prior` bands to the typical compression ratios of `docs` at each length.

    Fitting uses every text that `evaluate_quality` keeps given the prior and `quality_options`.
    Each band's bounds move towards Tukey's fences, `fence` interquartile ranges outside the
    quartiles, and move further for bands with more varied texts. Ratios within a relative
    `tolerance` of the median remain accepted, and bounds never widen.

    Each narrow length slice has equal weight regardless of its row count, so duplicates and
    near-duplicates, which fall into one or two slices, cannot skew a band. Null and empty texts
    are ignored, long texts are not truncated, and empty input leaves the bounds unchanged.
    """
    lengths, *prior_bounds = zip(*sorted(prior))
    evaluated_df = evaluate_quality(docs.select("text"), prior, **quality_options)
    band_stats = {
        row.band: row for row in _compute_ratio_quartiles(evaluated_df).collect()
    }

    def fit_band(band: int) -> CompressionBand:
        n_bytes = round(2 ** (band / BANDS_PER_OCTAVE))
        low, high = (
            float(np.interp(log(n_bytes), np.log(lengths), bounds))
            for bounds in prior_bounds
        )
        if band not in band_stats:
            return CompressionBand(n_bytes, low, high)
        (q1, median, q3), n_cells = band_stats[band].quartiles, band_stats[band].n_cells
        margin = fence * (q3 - q1)
        weight = n_cells / (n_cells + PRIOR_CELLS)
        low_delta = max(min(q1 - margin, median * (1 - tolerance)) - low, 0)
        high_delta = max(high - max(q3 + margin, median * (1 + tolerance)), 0)
        return CompressionBand(
            n_bytes, low + weight * low_delta, high - weight * high_delta
        )

    last_band = max([ceil(BANDS_PER_OCTAVE * log2(lengths[-1])), *band_stats]) + 1
    return [fit_band(band) for band in range(1, last_band + 1)]


def _compute_ratio_quartiles(evaluated_df: DataFrame) -> DataFrame:
    """Return ratio quartiles per `band` with kept texts. Log bins bound the histogram size."""
    histogram = evaluated_df.groupBy(
        F.floor(SLICES_PER_OCTAVE * F.log2(F.octet_length("text"))).alias("slice"),
        F.round(STEPS_PER_OCTAVE * F.log2("ratio")).alias("step"),
    ).agg(F.count_if("kept").alias("n"))
    slice_fraction = F.col("n") / F.sum("n").over(Window.partitionBy("slice"))
    weighted_ratios = histogram.filter("n > 0").select(
        F.round(F.col("slice") * BANDS_PER_OCTAVE / SLICES_PER_OCTAVE)
        .cast("int")
        .alias("band"),
        F.pow(2, F.col("step") / STEPS_PER_OCTAVE).alias("ratio"),
        F.ceil(1e6 * slice_fraction).alias("millionths"),
    )
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75], F.col("millionths")).alias(
        "quartiles"
    )
    return weighted_ratios.groupBy("band").agg(quartiles, F.count("*").alias("n_cells"))


def _interpolate_ratio_bounds(
    bands: Sequence[CompressionBand], n_bytes: Column
) -> tuple[Column, Column]:
    """Return the lower and upper ratio bounds at `n_bytes`, interpolated on log length."""

    def interpolate_bound(field: str) -> Column:
        bound = F.when(n_bytes >= bands[-1].n_bytes, getattr(bands[-1], field))
        for upper, lower in pairwise(reversed(bands)):
            fraction = F.log(n_bytes / lower.n_bytes) / log(
                upper.n_bytes / lower.n_bytes
            )
            interpolated = (
                getattr(lower, field) * (1 - fraction)
                + getattr(upper, field) * fraction
            )
            bound = bound.when(n_bytes >= lower.n_bytes, interpolated)
        return bound.otherwise(getattr(bands[0], field))

    return interpolate_bound("low"), interpolate_bound("high")
