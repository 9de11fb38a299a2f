"""Read CSV files with multiline quoted fields in parallel, using one task per split.

A task cannot tell on its own whether its split starts inside a quoted field. A first scan counts
quotes and keeps the few lines at each split boundary, and a prefix sum per file then gives each
split's initial quote state. A second scan assembles lines into records within each split. Only the
boundary lines are shuffled.
"""

import csv
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.fields import split_csv_record, unquoted
from patronage.kernels.quoted_lines import inner_records, survey_splits
from patronage.sources.file_order import with_file_position
from patronage.workspace import pin

# Maximum size of a multiline record. Anything larger is treated as having an unclosed quote.
MAX_RECORD_BYTES = 1 << 24

SPLIT = ["file_path", "split_start"]


def has_open_quote(line: Column) -> Column:
    """Return whether a line has an odd number of quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_quoted(raw_lines: DataFrame, delimiter: str) -> DataFrame:
    """Parse CSV files with headers into string columns. `raw_lines` must be split on LF only.

    The CSV columns are followed by the input's partition columns and those of `with_file_position`.
    An empty field is null unless it is quoted, and a malformed record fails the job.
    """
    lines = (
        with_file_position(raw_lines)
        .withColumn("line", F.col("value").cast("binary"))
        .drop("value")
    )
    header = bytes(lines.filter("split_start = 0").select("line").first()[0])
    names = next(csv.reader([header.decode(errors="replace")], delimiter=delimiter))

    text = F.regexp_replace(F.col("record").cast("string"), r"\r?\n?\z", "")
    records = _records(lines, header).withColumn("record", text).filter("record <> ''")
    parsed = records.withColumn(
        "fields", split_csv_record(F.col("record"), delimiter, strict=False)
    )
    malformed_error = F.raise_error(
        F.concat("file_path", F.lit(" has a malformed record: "), "record")
    )
    validated = F.when(F.size("fields") == len(names), F.col("fields")).otherwise(
        malformed_error
    )
    fields = (
        unquoted(F.nullif(F.col("fields")[i], F.lit(""))) for i in range(len(names))
    )
    columns = [field.alias(names[i] or f"_c{i}") for i, field in enumerate(fields)]
    return parsed.withColumn("fields", validated).select(
        *columns, *lines.drop("line").columns
    )


def _records(lines: DataFrame, header: bytes) -> DataFrame:
    metadata_columns = lines.drop("line").columns
    summarize_splits = partial(survey_splits, max_bytes=MAX_RECORD_BYTES)
    boundaries = pin(
        lines.mapInArrow(
            summarize_splits,
            _build_output_schema(lines, "n_odd bigint, head binary, tail binary"),
        )
    )
    prefix_sum = F.sum("n_odd").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    counts = pin(
        boundaries.select(*SPLIT, (prefix_sum - F.col("n_odd")).alias("before"))
    )

    # Safe to broadcast: there is at most one row per split, and Spark already holds the splits for
    # planning. Unlike a shuffle join, a broadcast join preserves line order.
    quoted_splits = F.broadcast(
        counts.filter("before % 2 = 1").selectExpr(*SPLIT, "true AS starts_quoted")
    )
    flagged_lines = lines.join(quoted_splits, SPLIT, "left")
    assemble_records = partial(inner_records, header=header, max_bytes=MAX_RECORD_BYTES)
    in_split_records = flagged_lines.mapInArrow(
        assemble_records, _build_output_schema(flagged_lines, "record binary")
    ).drop("starts_quoted")
    return in_split_records.unionByName(
        _merge_cross_split_records(boundaries.join(counts, SPLIT), metadata_columns)
    )


def _merge_cross_split_records(boundaries: DataFrame, place: list[str]) -> DataFrame:
    """Reassemble records that cross split boundaries.

    Fragments of the same record are preceded by the same number of lines with an odd quote count.
    Each merged record gets a `split_start` that sorts it between the splits it spans. `place` lists
    the partition and file position columns.
    """
    stack_expr = "stack(2, before, head, if(n_odd > 0, before + n_odd, 0), tail) AS (opened_by, piece)"
    fragments = boundaries.selectExpr(*place, stack_expr).filter("opened_by % 2 = 1")
    unclosed_error = F.raise_error(
        F.concat("file_path", F.lit(" has a quote that is not closed"))
    )
    fragment = F.struct(
        "split_start", F.coalesce("piece", unclosed_error).cast("string").alias("text")
    )
    records = fragments.groupBy(
        *(name for name in place if name != "split_start"), "opened_by"
    ).agg(
        (F.min("split_start") + 1).alias("split_start"),
        F.array_join(F.sort_array(F.collect_list(fragment)).text, "")
        .cast("binary")
        .alias("record"),
    )
    return records.drop("opened_by")


def _build_output_schema(lines: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType(
        [*lines.drop("line").schema, *StructType.fromDDL(extra_columns_ddl)]
    )
