"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle is hashed to one segment of its set's sketch and XORed into it, so the number of
segments, or bits, in which two sketches differ is at most the size of the sets' symmetric difference.
Matching sets differ in at most `d` shingles, where `d` follows from their sizes and the threshold.

1. Within a size band, all sketches have the same segments. A segment's key is the XOR of its
   shingles' full hashes, since 64 parity bits alone would often collide in a large corpus.
   A text with more than `d` keys that no other text has cannot match and is filtered out.
2. By the pigeonhole principle, matching sets share one of their `d + 1` rarest keys. Sets that share
   a key are grouped under the most typical one, the leader, so a set is shuffled once per leader.
3. Within each group, candidate pairs are pruned by the Hamming distance of their bit sketches, then
   verified against the full sets. Large groups are split into tiles of bounded size.

Shingles are compared by their 64-bit hashes. Candidates are never capped or sampled.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.llm.components import find_connected_components
from patronage.llm.kernels import parity
from patronage.operators.lookup import Lookup
from patronage.workspace import checkpoint_compact

# Target number of shingles per block, including a fixed overhead for each set.
BLOCK_SHINGLES = 1 << 20
_SET_OVERHEAD = 1 << 10


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts with no words never match.
    Every row is a document, even if its `doc_id` is null or duplicated, and null ids sort last.
    Texts are never truncated. Other columns do not affect matching, regardless of their names.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self.docs = docs_df
        self.scheme = parity.SketchScheme(shingle_words, Fraction(str(threshold)))
        self.block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id)."""
        component_lookup = Lookup(
            self._classes.select("text_id", "component_id"), "text_id"
        )
        return component_lookup.join(self._members, "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each connected component, unchanged.

        Ties between duplicate ids are broken by a hash of the row.
        """
        wrapped_df = frames.wrap_row(
            self.docs, text_id=frames.fingerprint(frames.utf8_bytes())
        )
        component_join = frames.PrefilteredJoin(
            self._classes, "text_id", skewed_like=self._members
        )
        singletons_df = component_join.left(wrapped_df).filter("is_first IS NULL")
        canonical_df = component_join.inner(wrapped_df).filter(
            "is_first AND row.doc_id <=> component_id"
        )
        tiebreak_window = Window.partitionBy("text_id").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        deduped_df = canonical_df.withColumn(
            "tie", F.row_number().over(tiebreak_window)
        ).filter("tie = 1")
        return singletons_df.select("row.*").union(deduped_df.select("row.*"))

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts by their smallest ids, `doc_id` and `other_id`.

        Near-duplicates produce a quadratic number of pairs, which `components` never materializes.
        """
        tiles_df = self._tiles(self._gatherings, is_open=F.lit(True))
        pairs_df = self._in_tiles(
            tiles_df, parity.list_links, "low bigint, high bigint"
        ).distinct()
        id_lookup = self._sketches.join(self._texts, "text_id").select(
            "node", "first_id"
        )
        id_lookup = Lookup(id_lookup, "node")
        pairs_df = id_lookup.join(
            checkpoint_compact(pairs_df).selectExpr("low AS node", "high")
        )
        pairs_df = id_lookup.join(
            pairs_df.selectExpr("first_id AS one", "high AS node")
        )
        sorted_ids = F.array_sort(F.array("one", "first_id"))
        return pairs_df.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        )

    @cached_property
    def _members(self) -> DataFrame:
        text = frames.utf8_bytes()
        set_size = frames.apply_arrow_kernel(
            partial(parity.set_sizes, self.scheme), "bigint", text
        )
        hash_cols = frames.fingerprint(text).alias("text_id"), F.xxhash64(text).alias(
            "owner"
        )
        return checkpoint_compact(
            self.docs.select("doc_id", set_size.alias("n_shingles"), *hash_cols)
        )

    @cached_property
    def _texts(self) -> DataFrame:
        by_text = self._members.filter("n_shingles > 0").groupBy("text_id")
        return by_text.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )

    def _suspects(self, texts_df: DataFrame) -> DataFrame:
        """Return owners with enough shared keys to match; more shared keys give a lower `rarity`."""
        n_shingles = self._members.agg(F.sum("n_shingles")).first()[0] or 0
        counts_df = frames.map_shared_keys(
            texts_df,
            partial(parity.key_entries, self.scheme),
            2 * self.scheme.reach(n_shingles),
            parity.count_shared,
            "owner bigint, needed int, shared bigint",
        )
        by_band = counts_df.repartition("owner").groupBy("owner", "needed")
        bands_df = by_band.agg(F.sum("shared").alias("shared"))
        rarity = F.min(F.floor(255.0 * F.col("needed") / F.col("shared"))).alias(
            "rarity"
        )
        return bands_df.filter("shared >= needed").groupBy("owner").agg(rarity)

    @cached_property
    def _sketches(self) -> DataFrame:
        """One node and sketch per distinct candidate text; typical texts get lower node ids."""
        texts_df = self.docs.select(frames.utf8_bytes().alias("text"))
        texts_df = texts_df.withColumn("owner", F.xxhash64("text"))
        candidate_join = frames.PrefilteredJoin(
            self._suspects(texts_df), "owner", skewed_like=self._members
        )
        candidates_df = candidate_join.inner(texts_df).distinct()
        sketch = frames.apply_arrow_kernel(
            partial(parity.sketch, self.scheme), parity.SKETCH_TYPE, "text"
        )
        nodes_df = candidates_df.select(
            (F.shiftleft("rarity", 55) + F.monotonically_increasing_id()).alias("node"),
            frames.fingerprint(F.col("text")).alias("text_id"),
            sketch.alias("sketch"),
        )
        return checkpoint_compact(nodes_df.select("node", "text_id", "sketch.*"))

    @cached_property
    def _gatherings(self) -> DataFrame:
        """Each set paired with the leaders of its rarest keys. Matching sets share a leader."""
        bands_df = self._sketches.select(
            "node", F.posexplode("bands").alias("band", "own")
        )
        keys_df = bands_df.select(
            "node", "band", "own.needed", F.explode("own.keys").alias("key")
        )
        key_stats_df = keys_df.groupBy("key").agg(
            F.count("*").alias("n"), F.min("node").alias("leader")
        )
        shared_df = Lookup(key_stats_df.filter("n > 1"), "key").join(keys_df)
        # Dropping the `needed - 1` most frequent keys leaves the `d + 1` rarest.
        frequency_window = Window.partitionBy("node", "band").orderBy(
            F.desc("n"), "key"
        )
        ranked_df = shared_df.repartition("node").withColumn(
            "place", F.row_number().over(frequency_window)
        )
        members_df = ranked_df.filter("place >= needed OR node = leader").select(
            "node", "leader"
        )
        sets_df = self._sketches.select("node", "shingles").hint("merge")
        return checkpoint_compact(
            members_df.distinct()
            .join(sets_df, "node")
            .withColumn("root", F.col("node"))
        )

    @cached_property
    def _roots(self) -> DataFrame:
        """The connected components of the nodes, built from each candidate group's spanning edges.

        Each block of a group is first connected locally, with a replica of the leader. Nodes that
        reach the leader are already connected, so only the rest are compared across blocks.
        """
        n_blocks = self._n_blocks(F.lit(True)).alias("n_blocks")
        block_counts_df = self._gatherings.groupBy("leader").agg(n_blocks)
        multi_block_lookup = Lookup(block_counts_df.filter("n_blocks > 1"), "leader")
        blocks_expr = "if(node = leader, sequence(0, n_blocks - 1), array(pmod(hash(node), n_blocks)))"
        assigned_df = multi_block_lookup.join(self._gatherings, "left").fillna(
            {"n_blocks": 1}
        )
        assigned_df = assigned_df.selectExpr("*", f"explode({blocks_expr}) AS tile")
        edges_df = checkpoint_compact(
            self._connect(assigned_df, "n_blocks > 1 AND (node != leader OR tile = 0)")
        )
        if multi_block_lookup.n_rows:
            members_df = edges_df.filter("shingles IS NOT NULL")
            tiles_df = self._tiles(members_df, is_open=F.col("root") != F.col("leader"))
            edges_df = edges_df.union(self._connect(tiles_df, goes_on="false"))
        return find_connected_components(edges_df.select("node", "root"))

    @cached_property
    def _classes(self) -> DataFrame:
        """Each text in a multi-row component, with the smallest id and whether the text holds it."""
        nodes_df = self._sketches.select("node", "text_id")
        labels_df = Lookup(self._roots, "node").join_even(nodes_df, "left")
        labels_df = labels_df.select(
            "text_id", F.coalesce("root", "node").alias("root")
        )
        texts_df = self._texts.join(labels_df, "text_id", "left")
        texts_df = checkpoint_compact(texts_df.filter("n_rows > 1 OR root IS NOT NULL"))
        labeled_df = texts_df.filter("root IS NOT NULL")
        canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "text_id")).alias(
            "first"
        )
        canonical_df = (
            labeled_df.groupBy("root")
            .agg(canonical, F.sum("n_rows").alias("size"))
            .filter("size > 1")
        )
        canonical_lookup = Lookup(
            canonical_df.selectExpr("root", "first.first_id id", "first.text_id own"),
            "root",
        )
        return (
            canonical_lookup.join(labeled_df)
            .selectExpr("text_id", "id AS component_id", "own = text_id AS is_first")
            .union(
                texts_df.filter("root IS NULL").selectExpr(
                    "text_id", "first_id", "true"
                )
            )
        )

    def _n_blocks(self, condition: Column) -> Column:
        weight = F.sum(
            F.when(condition, F.length("shingles") / 8 + _SET_OVERHEAD).otherwise(0)
        )
        return F.least(F.ceil(weight / self.block_shingles), F.count_if(condition))

    def _tiles(self, members_df: DataFrame, is_open: Column) -> DataFrame:
        """Build tiles (block pairs) so each `is_open` member is compared with its entire group."""
        block_counts = self._n_blocks(is_open).alias("n_open"), self._n_blocks(
            ~is_open
        ).alias("n_closed")
        count_lookup = Lookup(
            members_df.groupBy("leader").agg(*block_counts).filter("n_open > 0"),
            "leader",
        )
        block_id = F.when(is_open, F.expr("pmod(xxhash64(node), n_open)"))
        block_id = block_id.otherwise(F.expr("n_open + pmod(xxhash64(node), n_closed)"))
        n_tiles = F.col("n_open") + F.when(is_open, F.col("n_closed")).otherwise(0)
        replicated_df = count_lookup.join(members_df).withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
        )
        return replicated_df.withColumn(
            "tile", F.sort_array(F.array(block_id, "other"))
        )

    def _connect(self, tiles_df: DataFrame, goes_on: str) -> DataFrame:
        schema = "leader bigint, node bigint, root bigint, shingles binary"
        return self._in_tiles(
            tiles_df.withColumn("goes_on", F.expr(goes_on)), parity.connect, schema
        )

    def _in_tiles(
        self, tiles_df: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        keyed_df = tiles_df.withColumn("tile", F.xxhash64("leader", "tile"))
        return frames.map_groups(keyed_df, "tile", partial(kernel, self.scheme), schema)
