"""Exact substring deduplication across a corpus, using run-length indexes.

An index of the full corpus does not fit on one machine, and scanning every text against every shard
is quadratic. Instead, the corpus is sharded by content to co-locate all copies of a substring:

1. Every window of the minimum length has an anchor (a minimizer). A window with a unique anchor
   cannot be a duplicate. The rest form passages, which are routed to their anchor's `home` bucket.
2. Passages in a bucket are near-duplicates, so their Burrows-Wheeler transform has few runs.
   Matching statistics streamed from the samples at the run ends yield all long matches, and every
   occurrence of a window after the first is marked.
3. A bucket too large for one shard is split. Ranges that its shards leave unmarked are reprocessed
   with full windows as anchors, which shrinks the remaining data on each iteration.

Hashes are used only for routing. Duplicates are found by comparing bytes, so the result is exact.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.llm.kernels import passages as kernel
from patronage.operators.lookup import Lookup
from patronage.workspace import checkpoint_compact

SHARD_BYTES = 1 << 20

_EXCERPT_SCHEMA = "doc bigint, variant bigint, start bigint, content binary"
_MAX_DOC_ID = 2**63 - 1


def remove_repeats(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in
    the same document. Matches are found in the original input, may overlap, and never span
    documents. Adds `kept_bytes`, which may start or end mid-character, and `removed_spans`, the
    maximal removed byte ranges (end-exclusive). Existing columns with these names are overwritten,
    and all others are preserved.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    # A bucket has a bounded number of distinct windows. A shard must fit twice that to make progress.
    shard_bytes = max(shard_bytes, 2 * min_length * kernel.HOME_WINDOWS)
    chunks = _split_into_chunks(docs, min_length)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    span_dfs = [
        chunks.select("doc", "variant", "start", F.col("start").alias("end")).limit(0)
    ]
    anchor_length = max(1, 2 * min_length // 5)
    while n_bytes:
        passages = _find_shared_passages(chunks, n_bytes, min_length, anchor_length)
        marked_df = checkpoint_compact(_mark_repeats(passages, min_length, shard_bytes))
        span_dfs.append(marked_df.filter("content IS NULL").drop("content"))
        chunks = marked_df.filter("content IS NOT NULL").drop("end")
        n_bytes = chunks.agg(F.sum(F.length("content"))).first()[0]
        anchor_length = min_length
    return _remove_marked_spans(docs, reduce(DataFrame.union, span_dfs))


def _document_key_columns() -> dict[str, Column]:
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)),
        "variant": F.xxhash64(frames.utf8_bytes()),
    }


def _split_into_chunks(docs: DataFrame, window_length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one."""
    texts = frames.wrap_row(
        docs, **_document_key_columns(), content=frames.utf8_bytes()
    ).drop("row")
    last_start = F.length("content").cast("long") - window_length
    starts = F.when(
        last_start >= 0,
        F.sequence(F.lit(0), last_start, F.lit(kernel.WINDOWS_PER_CHUNK)),
    )
    chunk = F.substring(
        "content", F.col("start") + 1, kernel.WINDOWS_PER_CHUNK + window_length - 1
    )
    exploded_df = texts.withColumn("start", F.explode(starts))
    return exploded_df.select("doc", "variant", "start", chunk.alias("content"))


def _find_shared_passages(
    chunks: DataFrame, n_bytes: int, window_length: int, anchor_length: int
) -> DataFrame:
    chunks = chunks.withColumn(
        "owner", F.xxhash64("doc", "variant", "start", F.length("content"))
    )
    bucket_assignments = frames.map_shared_keys(
        chunks.select("owner", "content"),
        partial(kernel.anchor_entries, window_length, anchor_length),
        2 * n_bytes / (window_length - anchor_length + 2),
        kernel.assign_homes,
        "owner bigint, note int, home bigint",
    )
    ranges = _collect_sorted_sets(
        bucket_assignments, ["owner"], F.struct("note", "home"), "ranges"
    )
    matched_chunks = frames.PrefilteredJoin(ranges, "owner").inner(chunks)
    extract_passages = partial(kernel.cut_passages, window_length)
    return checkpoint_compact(
        matched_chunks.mapInArrow(extract_passages, f"{_EXCERPT_SCHEMA}, home bigint")
    )


def _mark_repeats(
    passages: DataFrame, window_length: int, shard_bytes: int
) -> DataFrame:
    """Return duplicate ranges (null `content`) and ranges that still need a cross-shard check."""
    n_shards = F.ceil(F.sum(F.length("content")) / shard_bytes).alias("n_shards")
    oversized_buckets = Lookup(
        passages.groupBy("home").agg(n_shards).filter("n_shards > 1"), "home"
    )
    numbered_df = passages.withColumn("number", F.monotonically_increasing_id())
    sharded_df = oversized_buckets.join(numbered_df, "left").selectExpr(
        "xxhash64(home, pmod(xxhash64(number), n_shards)) AS shard",
        "n_shards IS NOT NULL AS split",
        "* EXCEPT (home, number, n_shards)",
    )
    mark_duplicates = partial(kernel.mark_repeats, window_length)
    return frames.map_groups(
        sharded_df, "shard", mark_duplicates, f"{_EXCERPT_SCHEMA}, repeated boolean"
    ).selectExpr(
        "* EXCEPT (content, repeated)",
        "start + length(content) AS end",
        "if(repeated, NULL, content) AS content",
    )


def _remove_marked_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = _collect_sorted_sets(
        spans, ["doc", "variant"], F.struct("start", "end"), "marks"
    )
    marked_df = frames.PrefilteredJoin(spans_by_doc, "doc", "variant").left(
        frames.wrap_row(docs, **_document_key_columns())
    )
    inputs = frames.utf8_bytes("row.text"), F.coalesce("marks", F.array())
    deduped_df = marked_df.withColumn(
        "cut",
        frames.apply_arrow_kernel(kernel.cut_out, kernel.CUT_RESULT_TYPE, *inputs),
    )
    return frames.unwrap_row(deduped_df, "cut.kept_bytes", "cut.removed_spans")


def _collect_sorted_sets(
    df: DataFrame, keys: list[str], item: Column, output_col: str
) -> DataFrame:
    """Collect sorted distinct items per key. Items are offsets, so text length bounds each set."""
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(item)).alias(output_col))
    )
