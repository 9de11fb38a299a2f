"""Read delivered text files as numbered lines: `file_name`, `line_no` and `line_text`.

A delivery is a single file or, if it is large, several parts partitioned by starting line number:

    points/points_0001.csv
    points/file_name=points_0002.csv/first_line=1/part-....txt
    points/file_name=points_0002.csv/first_line=250001/part-....txt

This lets a large file be written in parallel and its parts be read in any order.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from patronage.operators.lookup import Lookup
from patronage.operators.selection import union_all
from patronage.sources.file_order import number_within_files, with_file_position
from patronage.sources.folders import subfolders

LINES_PER_PART = 250_000

_PART_PATH_PATTERN = r"/file_name=([^/]*)/first_line=([0-9]+)/[^/]*$"
_SCAN_SCHEMA = (
    "line_text string, file_path string, split_start bigint, extract_name string"
)


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines as text to a new folder, partitioned by `extract_name` if present."""
    file_key = _file_key_columns(archive)
    lines = Lookup(get_headers(archive).drop("header"), *file_key).join(archive)
    offset = F.col("line_no") - F.col("header_no")
    partition_columns = [*file_key, "first_line"]
    (
        lines.withColumn("first_line", offset - offset % lines_per_part + 1)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read raw lines from every file under `folder`, as a batch or a stream, for `number_lines`."""
    # Without an explicit lineSep, the reader would also split on a carriage return inside a field.
    raw_lines = reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    line_text = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return (
        with_file_position(raw_lines).withColumn("line_text", line_text).drop("value")
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add the delivered file's name and the line number to each scanned line."""
    path = F.col("file_path")
    first_line = F.regexp_extract(path, _PART_PATH_PATTERN, 2).try_cast("bigint")
    # A part's folder name is escaped twice: as a partition value, and then as part of a URI.
    file_name = F.when(
        first_line.isNull(), _unescape(F.substring_index(path, "/", -1))
    ).otherwise(_unescape(_unescape(F.regexp_extract(path, _PART_PATH_PATTERN, 1))))
    start = F.coalesce(first_line, F.lit(1))
    return number_within_files(raw_lines, "line_no", start, file_name=file_name).drop(
        "file_path"
    )


def scan_extracts(spark: SparkSession, base_folder: str) -> DataFrame:
    """Union `scan_text` over the subfolders of `base_folder`, using each name as `extract_name`."""
    scans = [
        scan_text(spark.read, f"{base_folder}/{name}").withColumn(
            "extract_name", F.lit(unquote(name.removeprefix("extract_name=")))
        )
        for name in subfolders(spark, base_folder)
    ]
    return union_all(*scans) if scans else spark.createDataFrame([], _SCAN_SCHEMA)


def get_headers(lines: DataFrame, content_column: str = "line_text") -> DataFrame:
    """Return each file's first line as `header` and its line number as `header_no`."""
    return lines.groupBy(*_file_key_columns(lines)).agg(
        F.min("line_no").alias("header_no"),
        F.min_by(content_column, "line_no").alias("header"),
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    headers = Lookup(get_headers(lines).drop("header"), *_file_key_columns(lines))
    return headers.join(lines).filter("line_no > header_no").drop("header_no")


def _file_key_columns(lines: DataFrame) -> list[str]:
    return [name for name in ("extract_name", "file_name") if name in lines.columns]


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
