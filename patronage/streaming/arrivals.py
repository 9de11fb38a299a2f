"""Streaming file sources that read a landing folder or replay a stored extract."""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from patronage.sources import lines, provenance
from patronage.sources.extracts import ExtractReader
from patronage.sources.folders import count_files, is_folder
from patronage.sources.schemas import EXTRACT_SCHEMAS, to_ddl
from patronage.sources.versions import (
    WriteFn,
    resolve_published_path,
    publish_if_changed,
)

# A file backlog is processed in about MIN_BATCHES micro-batches, each capped at MAX_FILES_PER_BATCH.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default Spark skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_landing_rows(
    spark: SparkSession, folder: str, extract_name: str
) -> DataFrame:
    """Stream an extract from Parquet files landing in `folder` or its `key=value` partitions."""
    columns = EXTRACT_SCHEMAS[extract_name]
    return (
        _create_stream_reader(spark, folder)
        .schema(to_ddl(columns))
        .parquet(folder)
        .select(*columns)
    )


def stream_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files landing anywhere under `folder`, using `lines.scan_text`."""
    return lines.scan_text(_create_stream_reader(spark, folder), folder)


def replay_rows(
    extracts: ExtractReader, extract_name: str, delivery_key: Column, folder: str
) -> DataFrame:
    """Replay a stored extract as a stream.

    A folder of Parquet files is streamed in place. A single file or a CSV extract is first staged
    once under `folder`, partitioned by `delivery_key`. Resuming a stream that was started with
    different extracts raises an error.
    """
    spark = extracts.spark
    path = extracts.path(extract_name)
    if path.endswith(".parquet") and is_folder(spark, path):
        path = resolve_published_path(spark, path)
        provenance.record_or_verify_inputs(spark, folder, provenance.fingerprint(path))
    else:
        deliveries = extracts[extract_name].withColumn("delivery", delivery_key)
        path = _stage_replay_files(
            extracts, folder, deliveries.write.partitionBy("delivery").parquet
        )
    return stream_landing_rows(spark, path, extract_name)


def replay_lines(extracts: ExtractReader, extract_name: str, folder: str) -> DataFrame:
    """Replay an extract's archived files as a stream, restoring them once under `folder`."""
    write_fn = partial(lines.restore_files, extracts.archived_lines(extract_name))
    return stream_landing_lines(
        extracts.spark, _stage_replay_files(extracts, folder, write_fn)
    )


def _stage_replay_files(extracts: ExtractReader, folder: str, write_fn: WriteFn) -> str:
    input_fingerprint = extracts.fingerprint()
    provenance.record_or_verify_inputs(extracts.spark, folder, input_fingerprint)
    return publish_if_changed(extracts.spark, folder, write_fn, input_fingerprint)


def _create_stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    n_files = count_files(spark, folder)
    files_per_batch = (
        min(ceil(n_files / MIN_BATCHES), MAX_FILES_PER_BATCH) or MAX_FILES_PER_BATCH
    )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
