"""Weighted Slope One: predict ratings from the mean rating differences between co-rated items.

See Lemire and Maclachlan, "Slope One Predictors for Online Rating-Based Collaborative Filtering"
(2005).

Only the item pairs needed for prediction are aggregated. They are partitioned into blocks by their
first item, and each training user's ratings are sent once to every block containing an item they
rated. The much larger set of per-user rating pairs exists only within tasks and is never shuffled.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import total
from patronage.kernels.gaps import gaps_in_tile
from patronage.models.matrix import CELL_KEY
from patronage.models.profiles import Profiles
from patronage.operators.lookup import Lookup
from patronage.operators.top_matches import Tiles
from patronage.parallel import run_concurrently
from patronage.workspace import pin, checkpoint_with_size

# Users with more ratings than this are joined to the needed pairs to avoid enumerating all pairs.
MAX_PAIRED_CELLS = 1_000
# Approximate number of item pairs per block.
BLOCK_PAIRS = 1_000_000

_PAIR = ("item_id", "other_id")


def predict(
    train: DataFrame,
    pairs: DataFrame,
    known: DataFrame,
    max_paired_cells: int = MAX_PAIRED_CELLS,
) -> DataFrame:
    """Predict ratings for `pairs` whose item is co-rated in `train` with a `known` item of the user."""
    known_lookup = Lookup(
        known.selectExpr("user_id", "item_id AS other_id", "rating"), "user_id"
    )
    query_pairs, profiles = run_concurrently(
        train.sparkSession,
        lambda: pin(known_lookup.join(pairs.select(*CELL_KEY))),
        lambda: Profiles.of(train, max_paired_cells),
    )
    partial_sums = _partial_sums(
        profiles, query_pairs.select(*_PAIR).dropna().distinct()
    )
    pair_sums = partial_sums.groupBy(*_PAIR).agg(
        F.sum("n").alias("n"), F.sum("gaps").alias("gaps")
    )
    prediction = F.expr("sum(n * rating + gaps) / sum(n) AS prediction")
    return (
        Lookup(pair_sums, *_PAIR).join(query_pairs).groupBy(*CELL_KEY).agg(prediction)
    )


def _partial_sums(profiles: Profiles, needed: DataFrame) -> DataFrame:
    """Compute partial co-rating counts (`n`) and rating difference sums (`gaps`) per needed pair."""
    needed, size = checkpoint_with_size(needed)
    tiles = _tiles(profiles.packed, needed, max(ceil(size.n_rows / BLOCK_PAIRS), 1))
    packed_sums = tiles.apply(
        gaps_in_tile, "item_id bigint, other_id bigint, n bigint, gaps double"
    )
    if profiles.unpacked is None:
        return packed_sums
    item_ratings = profiles.unpacked.selectExpr("user_id", "item_id", "centred AS x")
    other_ratings = profiles.unpacked.selectExpr(
        "user_id", "item_id AS other_id", "centred AS y"
    )
    unpacked_pairs = (
        Lookup(item_ratings, "item_id")
        .join(needed)
        .join(other_ratings, ["user_id", "other_id"])
    )
    return packed_sums.unionByName(
        unpacked_pairs.selectExpr(*_PAIR, "1L AS n", "x - y AS gaps")
    )


def _tiles(packed: DataFrame, needed: DataFrame, n_blocks: int) -> Tiles:
    """Hash-partition the needed pairs by first item and route users to their rated items' blocks."""
    block_expr = f"pmod(hash({{}}), {n_blocks})".format
    pair_blocks = (
        needed.groupBy(F.expr("bigint(item_id) AS candidate"))
        .agg(F.expr("collect_list(bigint(other_id)) AS others"))
        .withColumn("block", F.expr(block_expr("candidate")))
    )
    users = packed.selectExpr(
        "user_id AS target",
        "CAST(items AS array<bigint>) items",
        "centred",
        "size(items) weight",
    ).withColumn(
        "blocks", F.expr(f"array_distinct(transform(items, it -> {block_expr('it')}))")
    )
    total_weight, total_load = users.agg(
        total("weight"), total(F.expr("weight * size(blocks)"))
    ).first()
    routed_users = users.selectExpr("* EXCEPT (blocks)", "explode(blocks) AS block")
    return Tiles.by_load(routed_users, total_weight, total_load, pair_blocks)
