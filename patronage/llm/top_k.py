"""Exact maximum inner product search using impact-ordered indexes.

Vectors are sorted by direction and split into shards of bounded size, each indexed once. A query
first searches its most promising shard and uses the k-th best score as a threshold (`floor`). It is
then routed only to shards whose bounding cones can reach that threshold, which also allows early
termination within those shards.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.kernels import impact_index
from patronage.llm.vectors import is_valid_vector
from patronage.operators.directions import ConeIndex, with_sectors
from patronage.operators.top_matches import Tiles, pin_with_total_weight
from patronage.parallel import get_shuffle_partitions
from patronage.workspace import checkpoint_compact, checkpoint_with_metrics

# Approximate number of vector components per shard.
BLOCK_CELLS = 1 << 20


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    n_levels: int = 32,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component `x` is
    quantized to `floor(scale * x)`, and the score is the integer inner product. Ties go to the
    smaller id. Candidates with the query's own id are excluded, and duplicates count separately.

    Vectors of different lengths are zero-padded. Rows with a null id, a null vector, or a null or
    non-finite component are skipped. Very large vectors are ranked normally, and the job fails
    only if a returned score overflows 64 bits. Empty input gives empty output.
    """
    return ShardedIndex(candidates, scale, n_levels, block_cells).search(queries, k)


class ShardedIndex:
    """Checkpointed shard indexes over `candidates`, reusable across searches; see `search_top_k`."""

    def __init__(
        self,
        candidates: DataFrame,
        scale: int = 1024,
        n_levels: int = 32,
        block_cells: int = BLOCK_CELLS,
    ):
        shards, metrics = checkpoint_with_metrics(
            _build_shard_indexes(
                _prepare_vectors(candidates, scale), n_levels, block_cells
            ),
            n_shards=F.count("*"),
            n_ranges=F.max("range") + 1,
            n_places=F.max("place") + 1,
        )
        n_ranges = metrics["n_ranges"] or 1
        max_shards_per_range = metrics["n_places"] or 1
        self.scale = scale
        self.n_shards = metrics["n_shards"]
        self._blocks = range(n_ranges * max_shards_per_range)
        self._shards = shards.withColumn(
            "block", F.col("place") * n_ranges + F.col("range")
        )
        if self.n_shards > 1:
            cones = checkpoint_compact(self._shards.select("block", F.inline("cones")))
            self._directory = ConeIndex(cones, self._blocks)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` candidates per query as `query_id`, `rank`, `vec_id` and `score`."""
        if k < 1:
            raise ValueError("k must be positive")
        prepared_df, query_weight = pin_with_total_weight(
            _prepare_vectors(queries, self.scale).selectExpr(
                "*",
                "monotonically_increasing_id() AS target",
                f"size(vector) + {k} AS weight",
                "double(NULL) AS floor",
            )
        )
        if self.n_shards <= 1:
            routed_df = prepared_df.withColumn("block", F.lit(self._blocks[-1]))
            tiles = Tiles.even(
                routed_df, query_weight, self._indexes(), self._blocks[-1:]
            )
            return _rank_hits(_search_tiles(tiles, k), k)

        initial_routes = checkpoint_compact(
            self._directory.likeliest(prepared_df, query_weight)
        )
        initial_hits = checkpoint_compact(
            self._visit(initial_routes, query_weight, query_weight, k)
        )
        bounded_df = initial_routes.drop("floor").join(
            _compute_score_thresholds(initial_hits, k), "target", "left"
        )
        remaining_blocks = F.array_remove("blocks", F.col("block"))
        routing_plan = self._directory.reachable(bounded_df, query_weight).withColumn(
            "blocks", remaining_blocks
        )
        routing_plan, total_load = pin_with_total_weight(
            routing_plan, "bigint(weight) * size(blocks)"
        )
        routed_df = routing_plan.withColumn("block", F.explode("blocks")).drop("blocks")
        return _rank_hits(
            initial_hits.union(self._visit(routed_df, query_weight, total_load, k)), k
        )

    def _visit(
        self, routed_df: DataFrame, query_weight: int, total_load: int, k: int
    ) -> DataFrame:
        """Search each query's assigned `block`. Hot shards are replicated to spread the load."""
        return _search_tiles(
            Tiles.by_load(routed_df, query_weight, total_load, self._indexes()), k
        )

    def _indexes(self) -> DataFrame:
        return self._shards.selectExpr("block", "block AS candidate", "index")


def _prepare_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Return the ids of valid rows and their vectors, quantized to integer-valued doubles."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    vector = F.transform("embedding", quantize).alias("vector")
    return valid_df.select(F.col("vec_id").cast("long"), vector)


def _build_shard_indexes(df: DataFrame, n_levels: int, block_cells: int) -> DataFrame:
    """Build one index row per shard, keyed by partition (`range`) and position in it (`place`)."""
    n_rows, n_dims = df.select(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    rows_per_shard = max(block_cells // n_dims, 1)
    n_shards = max(ceil(n_rows / rows_per_shard), 1)
    sort_exprs = {
        "squares": F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x),
        # The source partition id also separates exact duplicates, and is stable across task retries.
        "source": F.spark_partition_id(),
    }
    sort_keys = "sector", "squares", "vec_id", "source"
    keyed_df = with_sectors(df, n_rows, n_dims, n_shards).withColumns(sort_exprs)
    partitioned_df = keyed_df.repartitionByRange(
        min(n_shards, get_shuffle_partitions(df.sparkSession)), *sort_keys
    )
    build_indexes = partial(impact_index.index_shards, rows_per_shard, n_dims, n_levels)
    shards = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        build_indexes, impact_index.SHARD_SCHEMA
    )
    return shards.withColumn("range", F.spark_partition_id())


def _search_tiles(tiles: Tiles, k: int) -> DataFrame:
    return tiles.apply(partial(impact_index.search_tile, k), impact_index.HITS_SCHEMA)


def _compute_score_thresholds(hits: DataFrame, k: int) -> DataFrame:
    """Return a lower bound on the hit scores of each query that has `k` hits."""
    lower_bound = (
        f"CASE overflow WHEN 0 THEN score WHEN 1 THEN {2**63}D ELSE double('-inf') END"
    )
    hit_stats = hits.groupBy("target").agg(
        F.count("*").alias("n"), F.min(F.expr(lower_bound)).alias("floor")
    )
    return hit_stats.filter(F.col("n") == k).drop("n")


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("target").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    error_message = F.format_string(
        "the score of %d and %d exceeds 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))
