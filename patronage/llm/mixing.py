"""Mix sources to target weights using hash-based sampling.

Every document gets a deterministic sampling hash (`lot`). A source is repeated for as many full
epochs as fit in its target, and the remainder is filled with documents that hash below a threshold.
The threshold comes from a histogram of sizes over hash prefixes, refining only the boundary bucket.
Documents are never globally sorted or collected, and samples are nested: a larger budget selects a
superset of what a smaller one selects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import dense_ids
from patronage.workspace import checkpoint_compact, checkpoint_with_metrics

LOT_BITS, BUCKET_BITS = 60, 12


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(r"\S+")), F.lit(0)).cast("long")


def document_key() -> Column:
    """Hash `doc_id` and `text` to distinguish documents even when they share an id."""
    return F.xxhash64("doc_id", "text")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    index = F.pmod(F.col("number") - 1, len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[index]
    return dense_ids(docs, "source", "number").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    key: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, `source_size`, `target` and number of `copies` in the mix.

    `budget` times the total size (in words by default) is allocated to sources in proportion to
    `weights` (`source`, `weight`). Targets are capped at `max_epochs` times the source size, and
    the excess is redistributed. Sources without a positive weight get no copies. Each source ends
    up within half a document of its target.

    A null source is treated as a regular source, and a null size as 0. Rows with the same `key` (id
    and text by default) share a hash and are sampled as one document of their combined size. The
    result is independent of partitioning. Existing columns are kept unless they share a name with
    the four added ones. Documents are never split, and empty input gives empty output.
    """
    size = F.coalesce((word_count() if size is None else size).cast("long"), F.lit(0))
    key_hash = F.xxhash64(F.lit(seed), document_key() if key is None else key)
    sample_hash = F.shiftrightunsigned(key_hash, 64 - LOT_BITS)
    rows = frames.wrap_row(docs, source=F.col("source"), size=size, lot=sample_hash)
    hashes = checkpoint_compact(rows.drop("row"))
    sizes = hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint_compact(
        _build_source_lookup(weights.filter("weight > 0")).join_even(sizes, "left")
    )

    level = _solve_water_filling(sources, budget, max_epochs)
    max_size = F.col("source_size") * float(max_epochs)
    target = F.least(max_size, F.coalesce(F.col("weight") * level, F.lit(0.0)))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    sources = sources.withColumns({"target": target, "epochs": epochs}).drop("weight")
    remainders = sources.selectExpr("source", "target - epochs * source_size AS wanted")
    plans = _build_source_lookup(
        _compute_sampling_thresholds(hashes, remainders)
    ).join_even(sources, "left")

    copies = F.col("epochs") + F.when(F.col("lot") < F.col("threshold"), 1).otherwise(0)
    planned = _build_source_lookup(plans).join(rows, skewed_like=hashes)
    return frames.unwrap_row(
        planned, "size", "source_size", "target", copies.alias("copies")
    )


def mix(
    docs: DataFrame, weights: DataFrame, size: Column | None = None, **options
) -> DataFrame:
    """Return each document unchanged, repeated as many times as `plan_mix` specifies.

    Each partition is sorted by hash to spread out the copies of a document.
    """
    size = word_count() if size is None else size
    rows = frames.wrap_row(docs, source=F.col("source"), size=size, key=document_key())
    planned = plan_mix(rows, weights, F.col("size"), F.col("key"), **options)
    exploded = F.posexplode(F.array_repeat("key", F.col("copies").cast("int"))).alias(
        "copy", "key"
    )
    copies = planned.select("row", exploded)
    return copies.sortWithinPartitions(F.xxhash64("key", "copy")).select("row.*")


def _build_source_lookup(df: DataFrame) -> Lookup:
    return Lookup(df, "source", null_safe=True)


def _solve_water_filling(sources: DataFrame, budget: float, max_epochs: int) -> float:
    """Find the target size per unit of weight at which the capped targets exhaust the budget."""
    level, n_uncapped = 0.0, None
    while True:
        max_size = F.col("source_size") * max_epochs
        is_uncapped = F.col("weight") * level < max_size
        stats = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(~is_uncapped, max_size).otherwise(0)).alias("spent"),
            F.sum(F.when(is_uncapped, F.col("weight"))).alias("weight"),
            F.count_if(is_uncapped).alias("n_open"),
        ).first()
        if stats.n_open in (0, n_uncapped):
            return level
        level = max(level, (budget * stats.total - stats.spent) / stats.weight)
        n_uncapped = stats.n_open


def _compute_sampling_thresholds(hashes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash `threshold` per source that brings the sampled size closest to `wanted`."""
    pending = remainders.filter("wanted > 0").selectExpr(
        "source", "wanted", "0L AS prefix"
    )
    thresholds = pending.selectExpr("source", "prefix AS threshold").limit(0)
    hashes = hashes.filter("size > 0")
    for shift in range(LOT_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        in_bucket = F.shiftright("lot", shift + BUCKET_BITS) == F.col("prefix")
        hashes = (
            _build_source_lookup(pending)
            .join(hashes.select("source", "size", "lot"))
            .filter(in_bucket)
        )
        hashes = (
            hashes if shift + BUCKET_BITS == LOT_BITS else checkpoint_compact(hashes)
        )
        buckets = hashes.groupBy(
            "source", "wanted", F.shiftright("lot", shift).alias("prefix")
        ).agg(
            F.sum("size").alias("size"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("prefix")
        )
        buckets = buckets.withColumn(
            "wanted", F.col("wanted") - (cumulative_size - F.col("size"))
        )
        boundary_buckets, metrics = checkpoint_with_metrics(
            buckets.filter("wanted > 0 AND wanted <= size"),
            n_open=F.expr("count_if(low < high)"),
        )
        resolved = boundary_buckets.filter("low = high")
        thresholds = thresholds.union(
            resolved.selectExpr("source", "low + int(2 * wanted >= size)")
        )
        pending = boundary_buckets.filter("low < high").select(
            "source", "wanted", "prefix"
        )
        if not metrics["n_open"]:
            break
    return thresholds
