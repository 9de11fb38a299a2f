"""Write a stream to a `BatchStore` with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from patronage.sources.batch_store import BatchStore


def create_store_writer(
    stream: DataFrame,
    store: BatchStore,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to `process_batch`, which must commit to `store`.

    Set a trigger and start it, or pass it to `run_available_now`. After a restart Spark replays its
    last batch; if that batch is already committed, it is evaluated only to update Spark's own state.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch():
            process_batch(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    checkpoint = f"{store.folder}/checkpoint"
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_if_uncommitted
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, blocking until it is done."""
    writer.trigger(availableNow=True).start().awaitTermination()
