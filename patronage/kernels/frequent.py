"""A mergeable heavy-hitters sketch (Misra and Gries, 1982)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def frequent_values(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to `capacity` frequent values; `n` undercounts each by at most rows / capacity."""
    sketch = pa.schema({"value": pa.string(), "n": pa.int64()}).empty_table()
    for batch in batches:
        unit_counts = pa.table(
            [batch["value"], np.ones(len(batch), np.int64)], schema=sketch.schema
        )
        grouped = pa.concat_tables([sketch, unit_counts]).group_by(
            "value", use_threads=False
        )
        totals = grouped.aggregate([("n", "sum")]).sort_by([("n_sum", "descending")])
        counts = totals["n_sum"].to_numpy()
        decremented = counts[:capacity] - counts[capacity:].max(initial=0)
        sketch = pa.table(
            [totals["value"][:capacity], decremented], schema=sketch.schema
        )
    yield from sketch.to_batches()
