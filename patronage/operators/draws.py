"""Deterministic random sampling with an exact sample size.

Rows are sampled in order of their ticket, the MD5 hash of a seed and the row key. The sample is
therefore independent of row order and partitioning, and can be reproduced in any engine.
"""

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pass extends the hash prefix by three hex digits, so it collects at most 4,096 counts.
DIGITS_PER_PASS = 3
# Once at most this many candidate hashes remain, sort them instead of running another pass.
SORTABLE_TICKETS = 10_000
_TICKET_LENGTH = 32


def ticket(seed: int, *keys: str) -> Column:
    """Return the MD5 hex digest of `seed:key:...`."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def build_exact_sample_filter(
    population: DataFrame, hash_col: Column, size: Callable[[int], int]
) -> Column:
    """Build a predicate that selects the `size(n)` lowest hashes among `n` distinct rows.

    Hashes are uniformly distributed, so counting by prefix finds the cutoff in a few passes. The
    full population is never sorted or shuffled, and the predicate can be applied without a join to
    any table that has the key columns.
    """
    candidates = population.select(hash_col.alias("ticket"))
    counts = _count_by_prefix(candidates, DIGITS_PER_PASS)
    n_rows = sum(counts.values())
    cutoff_rank = min(size(n_rows), n_rows)
    if cutoff_rank <= 0:
        return F.lit(False)

    while True:
        cumulative_counts = list(accumulate(counts.values(), initial=0))
        prefix_index = bisect_left(cumulative_counts, cutoff_rank) - 1
        prefix = list(counts)[prefix_index]
        cutoff_rank -= cumulative_counts[prefix_index]
        candidates = candidates.filter(F.col("ticket").startswith(prefix))
        if counts[prefix] <= SORTABLE_TICKETS:
            return (
                hash_col
                <= candidates.orderBy("ticket").offset(cutoff_rank - 1).first().ticket
            )
        if len(prefix) == _TICKET_LENGTH:
            raise ValueError("the population of a draw must have one row per key")
        counts = _count_by_prefix(candidates, len(prefix) + DIGITS_PER_PASS)


def _count_by_prefix(hashes: DataFrame, prefix_length: int) -> dict[str, int]:
    return dict(
        sorted(
            hashes.groupBy(F.substring("ticket", 1, prefix_length)).count().collect()
        )
    )
