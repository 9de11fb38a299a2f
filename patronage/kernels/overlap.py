"""Label co-occurrence counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import owners


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts `n` of `labels` lists containing both `x` and `y`, including x = y."""
    for batch in batches:
        labels = batch["labels"].flatten().dictionary_encode()
        indicators = np.zeros((batch.num_rows, len(labels.dictionary)))
        indicators[owners(batch["labels"]), labels.indices.to_numpy()] = 1
        counts = (indicators.T @ indicators).astype(np.int64)
        x, y = np.nonzero(counts)
        names = labels.dictionary
        yield pa.record_batch(
            {"x": names.take(x), "y": names.take(y), "n": counts[x, y]}
        )
