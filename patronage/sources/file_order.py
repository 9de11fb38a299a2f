"""Recover the original record order of files that Spark reads in parallel splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.workspace import pin


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `file_path` and `split_start` to a DataFrame that comes directly from a file reader."""
    return df.select(
        "*",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def number_within_files(
    records: DataFrame,
    output_column: str,
    start: Column | int = 1,
    **file_columns: Column
) -> DataFrame:
    """Number each file's records from `start`. Requires unshuffled `with_file_position` output.

    Record order is preserved within a split, so only one count per split is shuffled and large
    files are still read in parallel. `start` and the added `file_columns` may be derived from
    `file_path`; they are evaluated once per split.
    """
    records = pin(records.withColumn("_read_id", F.monotonically_increasing_id()))
    split_stats = records.groupBy("file_path", "split_start").agg(
        F.count("*").alias("n_records"), F.max("_read_id").alias("last_id")
    )
    cumulative_count = F.sum("n_records").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offset = cumulative_count - F.col("last_id") + start - 1
    offsets = split_stats.withColumns({**file_columns, "_shift": offset}).drop(
        "n_records", "last_id"
    )
    with_offsets = Lookup(offsets, "file_path", "split_start").join(records)
    numbered = with_offsets.withColumn(
        output_column, F.col("_read_id") + F.col("_shift")
    )
    return numbered.drop("split_start", "_read_id", "_shift")
