"""Read and write results as Parquet or CSV with headers. A rerun supersedes the previous version."""

from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.file_order import with_file_position
from patronage.sources.quoted_csv import SPLIT, has_open_quote, parse_quoted
from patronage.sources.schemas import Columns, to_ddl
from patronage.sources.versions import (
    current_version_path,
    resolve_published_path,
    publish,
    publish_if_changed,
)

# RFC 4180 escapes a quote by doubling it (Spark defaults to a backslash) and preserves whitespace.
_RFC_4180 = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a small table of parameters or metrics via Arrow, so reads need no Python worker."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def store_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet and read it back."""
    path = publish(df.sparkSession, folder, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that `store_parquet` wrote to `folder`."""
    return spark.read.parquet(current_version_path(spark, folder))


def write_sidecar_tables(path: str, **tables: DataFrame) -> None:
    """Write a result's sidecar tables, such as id mappings, into its in-progress version."""
    for name, table in tables.items():
        table.write.parquet(f"{path}/_annexes/{name}")


def read_sidecar_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a sidecar table stored with the result in `folder`."""
    return spark.read.parquet(f"{current_version_path(spark, folder)}/_annexes/{name}")


def read_input_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read and cast `columns` from CSV with a header if `path` ends in `.csv`, else from Parquet."""
    data_path = resolve_published_path(spark, path)
    df = (
        read_csv(spark, data_path)
        if path.endswith(".csv")
        else spark.read.parquet(data_path)
    )
    return df.select(
        *(F.col(name).cast(type_name) for name, type_name in columns.items())
    )


def store_sorted(df: DataFrame, folder: str, sort_column: str) -> DataFrame:
    """Write a DataFrame already sorted by `sort_column` so that file path order matches row order.

    Spark names each file after its partition id, zero-padded to only five digits. Files are grouped
    into subfolders of 100,000 so that the ids within each subfolder have the same width.
    """
    file_group = F.format_string("%05d", F.expr("spark_partition_id() DIV 100000"))
    sorted_df = df.withColumn("shelf", file_group).sortWithinPartitions(
        "shelf", sort_column
    )
    path = publish(
        df.sparkSession, folder, sorted_df.write.partitionBy("shelf").parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


def load_or_build(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame], inputs: str
) -> DataFrame:
    """Read the table in `folder`, building it first unless its input fingerprint matches `inputs`."""
    path = publish_if_changed(
        spark, folder, lambda path: build().write.parquet(path), inputs
    )
    return spark.read.parquet(path)


def store_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as CSV files with headers and read it back.

    Null is written as an empty field and the empty string as `""`, so the round trip is lossless.
    """
    options = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    spark = df.sparkSession
    observation = Observation()
    string_columns = (
        F.col(f"`{name}`") for name, type_name in df.dtypes if type_name == "string"
    )
    observed_df = df.observe(
        observation,
        F.bool_or(F.concat_ws("", *string_columns).contains("\n")).alias("breaks"),
    )
    path = publish(spark, folder, observed_df.write.options(**_RFC_4180, **options).csv)
    one_line_columns = () if observation.get["breaks"] else df.columns
    return read_csv(
        spark, path, df.schema, one_line_columns=one_line_columns, **options
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    with_position: bool = False,
    delimiter: str = ",",
    one_line_columns: Collection[str] = (),
    **options: str,
) -> DataFrame:
    """Read headed CSV, as text if there is no schema. A malformed record fails the job.

    Every file is read in parallel splits, even if quoted fields span lines. The files are searched
    for the first such field, unless they have only `one_line_columns`, which cannot hold one.
    `with_position` adds the columns of `with_file_position`.
    """
    # Spark distinguishes `""` from a missing value only if nullValue is a sentinel no field contains.
    reader = spark.read.options(
        **_RFC_4180, **options, nullValue=uuid4().hex, mode="FAILFAST"
    )
    df = reader.csv(path, schema, delimiter.replace("\\", r"\\"), enforceSchema=False)
    lines = spark.read.text(path, lineSep="\n")
    is_single_line = set(df.columns) <= {*one_line_columns, *lines.columns[1:]}
    if is_single_line or lines.filter(has_open_quote(lines.value)).isEmpty():
        return with_file_position(df) if with_position else df
    typed_columns = (
        F.col(f"`{field.name}`").cast(field.dataType) for field in df.schema
    )
    return parse_quoted(lines, delimiter).select(
        *typed_columns, *(SPLIT if with_position else ())
    )
