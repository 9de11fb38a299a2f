"""Higher-order column expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark may otherwise recompute it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of `func` over the elements of an array, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are built block by block to keep long arrays cheap.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(_last(acc) + x)),
        )

    def append_block(acc: Column, block: Column) -> Column:
        return F.concat(
            acc, F.array(F.slice(scan(block, _last(_last(acc))), 2, _BLOCK_SIZE))
        )

    def scan_in_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_BLOCK_SIZE))
        blocks = F.transform(starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE))
        sums = F.flatten(F.aggregate(blocks, F.array(F.array(F.lit(0))), append_block))
        return F.slice(sums, 2, F.size(numbers))

    return let(values, scan_in_blocks)


def _last(values: Column) -> Column:
    return F.element_at(values, -1)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match empty text.

    Each match is a struct with `start` and exclusive `end` offsets in code points, and a `value`.
    """

    def add_offsets(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(hits))
        ends = cumulative_sums(
            F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit))
        )
        spans = F.zip_with(
            hits,
            ends,
            lambda hit, end: F.struct(
                (end - F.length(hit)).alias("start"),
                end.alias("end"),
                hit.alias("value"),
            ),
        )
        return F.when(F.size(hits) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
