"""Find each user's nearest neighbours by cosine, Jaccard or Pearson similarity.

Cosine and Pearson compare mean-centred ratings on co-rated items; Jaccard compares the sets of
rated items. Similarities are rounded to nine decimals and must be positive. Ties are broken by
ascending user id.

Identical profiles are deduplicated and searched once, and only the first few users with a given
profile are indexed as candidates. For example, nine brands yield at most 511 distinct Jaccard
profiles, regardless of the number of users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import COMPARISON_DECIMALS
from patronage.kernels.similarity import MIN_SPREAD
from patronage.models.neighbor_index import NeighborIndex
from patronage.models.neighbor_search import ApproximateSearch, ExactSearch
from patronage.models.profiles import Profiles
from patronage.operators.lookup import Lookup
from patronage.operators.selection import top_per_group, union_all
from patronage.operators.top_matches import (
    StageRecorder,
    unrecorded,
    pin_with_total_weight,
)
from patronage.parallel import run_concurrently

MEASURES = ("cosine", "jaccard", "pearson")
N_NEIGHBORS = 50
# Number of candidate ratings indexed per task.
BLOCK_CELLS = 400_000

# SQL aggregate for each measure, where x and y are two users' centred ratings of co-rated items.
_SIMILARITY_EXPRESSIONS = {
    "cosine": f"""
        CASE WHEN sqrt(least(sum(x * x), sum(y * y))) >= {MIN_SPREAD}
             THEN try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))) END""",
    "jaccard": "count(y) / (max(n_own + n_theirs) - count(y))",
    "pearson": f"""
        CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= {MIN_SPREAD}
             THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END""",
}
_PAIR_KEY = ["user_id", "neighbor_id"]
_TARGET_COLUMNS = ["user_id", "item_id", "centred AS x", "n_rated AS n_own"]
_NEIGHBOR_COLUMNS = [
    "user_id AS neighbor_id",
    "item_id",
    "centred AS y",
    "n_rated AS n_theirs",
]


def build_neighbor_index(
    candidates: Profiles,
    measures: Sequence[str] = MEASURES,
    limit: int = N_NEIGHBORS,
    block_cells: int = BLOCK_CELLS,
) -> NeighborIndex:
    """Build a reusable index of `candidates` for searches of up to `limit` neighbours."""
    if unknown_measures := set(measures) - set(MEASURES):
        raise ValueError(f"unknown similarity measures: {sorted(unknown_measures)}")
    # Keep one extra entry, because a shared neighbour list may include the target user.
    candidate_profiles = _build_measure_profiles(candidates.packed, measures)
    n_entries = limit + 1
    capped_profiles = top_per_group(
        candidate_profiles, ["target"], ["user_id"], n_entries, "copy"
    )
    index_rows = capped_profiles.selectExpr(
        "measure", "user_id AS candidate", "items", "centred"
    )
    return NeighborIndex.build(index_rows, n_entries, block_cells)


def nearest_neighbors(
    targets: Profiles,
    candidates: Profiles,
    measures: Sequence[str] = MEASURES,
    limit: int = N_NEIGHBORS,
    min_recall: float = 1.0,
    block_cells: int = BLOCK_CELLS,
    index: NeighborIndex | None = None,
    recorder: StageRecorder = unrecorded,
) -> DataFrame:
    """Return up to `limit` ranked neighbours per measure and target user, excluding self-matches.

    A `min_recall` below 1 enables approximate search, where only that fraction of the results must
    score as well as the exact ones. Pass a prebuilt `index` to avoid reindexing the candidates. A
    search whose stages are saved by `recorder` can be resumed, provided it uses the same index.
    """
    if index and index.limit <= limit:
        raise ValueError(
            f"the index serves lists of up to {index.limit - 1} neighbours"
        )
    queries = _build_measure_profiles(targets.packed, measures)
    distinct_queries = queries.groupBy("target", "measure", "items", "centred").count()
    index, search_inputs = run_concurrently(
        queries.sparkSession,
        lambda: index or build_neighbor_index(candidates, measures, limit, block_cells),
        lambda: pin_with_total_weight(
            distinct_queries.withColumn("weight", F.size("items") + limit + 1)
        ),
    )
    search = (
        ApproximateSearch(index, min_recall) if min_recall < 1 else ExactSearch(index)
    )
    matches, _ = run_concurrently(
        queries.sparkSession, lambda: search.run(*search_inputs, recorder), index.later
    )
    neighbors = _rank_neighbors(matches, queries, limit)
    if targets.unpacked is None and candidates.unpacked is None:
        return neighbors

    pairs = neighbors.drop("neighbor_rank").unionByName(
        _score_unpacked(targets, candidates, measures)
    )
    order = [F.desc("similarity"), "neighbor_id"]
    top_neighbors = top_per_group(
        pairs, ["measure", "user_id"], order, limit, "neighbor_rank"
    )
    return top_neighbors.select(*neighbors.columns)


def compute_pair_similarities(
    pairs: DataFrame, profiles: Profiles, measures: Sequence[str]
) -> DataFrame:
    """Compute unrounded similarities per (`user_id`, `neighbor_id`) pair, null where undefined."""
    pair_lookup = Lookup(pairs.select(*_PAIR_KEY).distinct(), "user_id")
    ratings = profiles.cells()
    co_ratings = pair_lookup.join(ratings.selectExpr(*_TARGET_COLUMNS)).join(
        ratings.selectExpr(*_NEIGHBOR_COLUMNS), ["neighbor_id", "item_id"]
    )
    scores = pair_lookup.table.join(
        _score_pairs(co_ratings, measures), _PAIR_KEY, "left"
    )
    return scores.fillna(0, ["n_common", *({"jaccard"} & set(measures))])


def _rank_neighbors(matches: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    neighbors_expr = (
        f"slice(filter(matches, entry -> entry.candidate <> user_id), 1, {limit})"
    )
    return (
        Lookup(matches, "target")
        .join(queries.select("measure", "user_id", "target"))
        .selectExpr(
            "measure", "user_id", f"posexplode({neighbors_expr}) AS (index, entry)"
        )
        .selectExpr(
            "measure",
            "user_id",
            "index + 1 AS neighbor_rank",
            "entry.candidate AS neighbor_id",
            "entry.score AS similarity",
            "entry.n_common",
        )
    )


def _build_measure_profiles(packed: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build one profile per user and measure, with its 128-bit hash in `target`.

    Users with constant ratings are excluded for cosine and Pearson, which are undefined for them.
    """
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, measure, items, centred)), 16, '0')"
        for seed in range(2)
    )
    return (
        packed.withColumn("measure", F.explode(F.lit(list(measures))))
        .filter("measure = 'jaccard' OR array_max(centred) > array_min(centred)")
        .selectExpr(
            "measure",
            "user_id",
            "items",
            "if(measure = 'jaccard', NULL, centred) centred",
        )
        .withColumn("target", F.expr(f"unhex({' || '.join(hash_exprs)})"))
    )


def _score_unpacked(
    targets: Profiles, candidates: Profiles, measures: Sequence[str]
) -> DataFrame:
    """Score pairs that involve one of the few unpacked users by joining on `item_id`."""
    co_rating_dfs = []
    if targets.unpacked is not None:
        unpacked_lookup = Lookup(
            targets.unpacked.selectExpr(*_TARGET_COLUMNS), "item_id"
        )
        co_rating_dfs.append(
            unpacked_lookup.join(candidates.cells().selectExpr(*_NEIGHBOR_COLUMNS))
        )
    if candidates.unpacked is not None:
        unpacked_lookup = Lookup(
            candidates.unpacked.selectExpr(*_NEIGHBOR_COLUMNS), "item_id"
        )
        co_rating_dfs.append(
            unpacked_lookup.join(
                Profiles(targets.packed).cells().selectExpr(*_TARGET_COLUMNS)
            )
        )
    return (
        _score_pairs(
            union_all(*co_rating_dfs).filter("user_id <> neighbor_id"), measures
        )
        .unpivot([*_PAIR_KEY, "n_common"], list(measures), "measure", "similarity")
        .withColumn("similarity", F.round("similarity", COMPARISON_DECIMALS))
        .filter("similarity > 0")
    )


def _score_pairs(co_ratings: DataFrame, measures: Sequence[str]) -> DataFrame:
    score_cols = [
        F.expr(_SIMILARITY_EXPRESSIONS[measure]).alias(measure) for measure in measures
    ]
    return co_ratings.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("n_common"), *score_cols
    )
