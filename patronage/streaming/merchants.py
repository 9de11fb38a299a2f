"""Maintain the published top merchant ranking from a stream of postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.functions.text import Rule
from patronage.operators.lookup import Lookup
from patronage.programme import merchants
from patronage.programme.visits import filter_earning_postings
from patronage.sources.batch_store import BatchStore, Table
from patronage.streaming.runner import create_store_writer
from patronage.workspace import pin

NAME_COUNTS = Table(
    "name_counts",
    {"merchant_name": "string", "n_postings": "bigint"},
    ("merchant_name",),
)
TOP_MERCHANTS = Table("top_merchants", {"merchant_rank": "int", **NAME_COUNTS.columns})


def maintain_top_merchants(
    postings: DataFrame,
    cohort: Lookup,
    rules: Sequence[Rule],
    store: BatchStore,
    limit: int = merchants.TOP_MERCHANTS,
) -> DataStreamWriter:
    """Maintain an exact count per merchant name and replace `TOP_MERCHANTS` after each batch.

    Counts only increase, so a merchant can be in the new ranking only if it was in the previous one
    or appears in the current batch. Only those candidates are ranked.
    """

    def update_top_merchants(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = merchants.name_counts(
            merchants.map_descriptions_to_merchants(cohort.keep(batch_df), rules)
        )
        counts = pin(store.added_up(NAME_COUNTS, batch_counts))
        candidates = (
            counts.unionByName(store.read(TOP_MERCHANTS).drop("merchant_rank"))
            .groupBy("merchant_name")
            .agg(F.max("n_postings").alias("n_postings"))
        )
        top_merchants = merchants.rank_names(candidates, limit)
        store.commit(
            batch_id, {NAME_COUNTS: counts}, replacements={TOP_MERCHANTS: top_merchants}
        )

    return create_store_writer(
        filter_earning_postings(postings).select("member_id", "description"),
        store,
        update_top_merchants,
    )
