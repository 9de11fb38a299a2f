"""Word count, repetition and compression metrics for text."""

import numpy as np
import pyarrow as pa
import zstandard

from patronage.llm.kernels.batches import byte_lengths, flatten_bytes, slice_by_size
from patronage.llm.kernels.words import GOLDEN_GAMMA, hash_shingles, hash_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_COUNTS_TYPE = ", ".join(f"{name} bigint" for name in WORD_COUNTS)
COMPRESSION_TYPE = "n_bytes bigint, ratio double, chunk_ratios array<double>"

_SPACE_OR_CONTINUATION = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def word_counts(texts: pa.Array) -> pa.Array:
    """Compute the `WORD_COUNTS` metrics for each text."""
    counts = np.zeros((len(WORD_COUNTS), len(texts)), np.int64)
    for chunk in slice_by_size(byte_lengths(texts)):
        word_hashes, n_words = hash_words(*flatten_bytes(texts[chunk]))
        text_counts = zip(*map(_compute_text_counts, texts[chunk].to_pylist()))
        counts[:, chunk] = (
            n_words,
            *text_counts,
            _count_repeated_words(word_hashes, n_words),
        )
    return pa.StructArray.from_arrays(list(counts), WORD_COUNTS)


def _compute_text_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _SPACE_OR_CONTINUATION))
    return (
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    shingles, offsets = hash_shingles(word_hashes, n_words, REPEAT_WORDS)
    text_idx = np.repeat(np.arange(len(n_words)), np.diff(offsets))
    shingles += text_idx.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(shingles)
    duplicates = np.flatnonzero(np.diff(shingles[order]) == 0)
    starts = np.union1d(order[duplicates], order[duplicates + 1])
    # Count each repeated shingle only up to the next one in the same text, so overlaps count once.
    gaps = np.diff(
        starts + REPEAT_WORDS * text_idx[starts], append=np.iinfo(np.int64).max
    )
    return np.bincount(text_idx[starts], np.minimum(gaps, REPEAT_WORDS), len(n_words))


def compression(level: int, chunk_bytes: int, texts: pa.Array) -> pa.Array:
    """Compute the compressed-to-raw size ratio per text, and per chunk for multi-chunk texts.

    The last chunk is aligned to the end of the text and may overlap the previous one, so all chunks
    have the same length.
    """
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress

    def compute_metrics(text: bytes) -> tuple:
        ends = [*range(chunk_bytes, len(text), chunk_bytes), len(text)]
        chunks = (
            [text[end - chunk_bytes : end] for end in ends] if len(ends) > 1 else []
        )
        ratio = len(compress(text)) / len(text) if text else None
        return (
            len(text),
            ratio,
            [len(compress(chunk)) / chunk_bytes for chunk in chunks],
        )

    fields = {
        "n_bytes": pa.int64(),
        "ratio": pa.float64(),
        "chunk_ratios": pa.list_(pa.float64()),
    }
    return pa.array(
        [compute_metrics(text.as_py()) for text in texts], pa.struct(fields)
    )
