"""Ingest postings files into a typed table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.sources import deliveries
from patronage.sources.batch_store import BatchStore, Table
from patronage.sources.schemas import DELIVERED_POSTING_COLUMNS
from patronage.streaming.runner import create_store_writer

POSTINGS = Table("postings", {"file_name": "string", **DELIVERED_POSTING_COLUMNS})
QUARANTINE = Table("quarantine", deliveries.QUARANTINE_COLUMNS)


def ingest_postings(raw_lines: DataFrame, store: BatchStore) -> DataStreamWriter:
    """Append every line of a `lines.scan_text` stream to `POSTINGS` or to `QUARANTINE`.

    Both tables are committed atomically, so a restart can neither lose nor duplicate a line.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = deliveries.validate_postings(batch_df)
        store.commit(
            batch_id, {POSTINGS: validated.accepted, QUARANTINE: validated.rejected}
        )

    return create_store_writer(raw_lines, store, load_batch)


def build_load_report(store: BatchStore) -> DataFrame:
    """Return each file's accepted and rejected row counts and its latest posting timestamp."""
    lines = store.read(POSTINGS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count_if(F.isnull("reason")).alias("n_accepted"),
        F.count("reason").alias("n_rejected"),
        F.max("point_ts").alias("latest_ts"),
    )
