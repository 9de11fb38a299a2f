"""Blended-spectrum presence kernel on byte n-grams, computed with dense matrix products.

The kernel value of two texts is the number of distinct n-grams they share, up to the maximum n-gram
length, divided by the geometric mean of their distinct n-gram counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import spans
from patronage.llm.kernels.batches import (
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
)
from patronage.llm.kernels.words import lower_ascii

# Fibonacci hashing multiplier: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_BATCH = 64

MOMENTS_SCHEMA = "cell bigint, value double"
SCORE_TYPE = "label int, score double"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams into `2^bits` features, splitting long texts to avoid saturating them."""

    longest_gram: int = 5
    bits: int = 15
    window_bytes: int = 2048

    def presence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an L2-normalized n-gram presence vector for each text."""
        n_rows = len(offsets) - 1
        lengths = np.diff(offsets)
        present = np.zeros((n_rows << self.bits) + 1, bool)
        row_offsets = np.repeat(np.arange(n_rows) << self.bits, lengths)
        symbols = lower_ascii(data).astype(np.uint32) + np.uint32(1)
        hashes = np.zeros(len(data), np.uint32)
        cross_boundary = np.zeros(0, np.int64)
        for shift in range(min(self.longest_gram, len(data))):
            hashes = (hashes[: len(data) - shift] + symbols[shift:]) * _HASH_MULTIPLIER
            indices = row_offsets[: len(hashes)] + (hashes >> (32 - self.bits))
            indices[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(indices))]
            ] = -1
            present[indices] = True
            cross_boundary = np.append(cross_boundary, offsets[1:] - shift - 1)
        present = present[:-1].reshape(n_rows, -1)
        n_present = np.bitwise_count(present.view(np.uint64)).sum(
            1, np.float32, keepdims=True
        )
        return present.astype(np.float32) * np.maximum(n_present, 1) ** -0.5

    def windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split texts evenly into windows and yield batches of (text index, weight, features)."""
        lengths = byte_lengths(texts)
        for chunk in slice_by_size(lengths):
            data, offsets = flatten_bytes(texts[chunk])
            counts = -(-lengths[chunk] // self.window_bytes)
            rows = np.repeat(np.arange(len(counts)), counts)
            starts = (
                spans(np.zeros_like(counts), counts)
                * lengths[chunk][rows]
                // counts[rows]
            )
            splits = np.append(offsets[rows] + starts, len(data))
            for i in range(0, len(rows), _ROWS_PER_BATCH):
                batch_rows = rows[i:][:_ROWS_PER_BATCH]
                bounds = splits[i:][: _ROWS_PER_BATCH + 1]
                features = self.presence(
                    data[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield chunk.start + batch_rows, 1 / counts[batch_rows], features

    def landmark_features(self, landmarks: list[bytes]) -> np.ndarray:
        """Return the landmark feature matrix, treating each landmark as a single window."""
        data = np.frombuffer(b"".join(landmarks), np.uint8)
        return self.presence(
            data, sizes_to_offsets([len(landmark) for landmark in landmarks])
        )


def moments(
    spectrum: NgramHasher,
    landmarks: list[bytes],
    n_labels: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum `K'[K Y]` over one partition, for landmark kernel values `K` and one-hot targets `Y`."""
    basis, sums = None, 0.0
    for batch in batches:
        basis = spectrum.landmark_features(landmarks) if basis is None else basis
        labels = batch["label"].to_numpy()
        for rows, window_weights, features in spectrum.windows(batch["content"]):
            kernel = features @ basis.T
            targets = labels[rows, None] == np.arange(n_labels)
            sums += (kernel.T * window_weights) @ np.hstack([kernel, targets])
    if np.ndim(sums):
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def classify(spectrum: NgramHasher, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Predict each text's label, scored as its fraction of the positive one-vs-rest outputs."""
    outputs = np.zeros((len(texts), weights.shape[1]))
    for rows, window_weights, features in spectrum.windows(texts):
        np.add.at(outputs, rows, window_weights[:, None] * (features @ weights))
    positive = np.maximum(outputs, 0)
    scores = positive.max(1) / np.maximum(positive.sum(1), np.finfo(float).tiny)
    columns = outputs.argmax(1).astype(np.int32), scores.round(4)
    return pa.StructArray.from_arrays(columns, ["label", "score"])
