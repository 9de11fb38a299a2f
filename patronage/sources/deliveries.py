"""Validate delivered lines against a declared schema and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.fields import NULL_VALUES, csv_fields, try_cast_field
from patronage.sources.lines import number_lines
from patronage.sources.schemas import (
    DELIVERED_POSTING_COLUMNS,
    EXTRACT_SCHEMAS,
    Columns,
)

QUARANTINE_COLUMNS: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
    "bad_column": "string",
}


@dataclass(frozen=True)
class CheckedLines:
    """Validation result: each line is either a typed row with its `file_name` or a quarantine record.

    `reason` is the first failed check, in the order blank, quoting, field_count and value. For
    value, `bad_column` names the leftmost field that failed to cast.
    """

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> "CheckedLines":
        """Split parsed lines that have `file_name` and `line_no`; `pin` them first if using both outputs."""
        return cls(
            accepted=parsed.filter("reason IS NULL").select(
                "file_name", *_value_columns(parsed)
            ),
            rejected=parsed.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
        )


def validate_postings(lines: DataFrame, delimiter: str = ",") -> CheckedLines:
    """Validate postings lines from `scan_text`, skipping each file's header row."""
    return CheckedLines.of(
        number_lines(parse_postings(lines, delimiter)).filter("line_no > 1")
    )


def validate_triplets(lines: DataFrame) -> CheckedLines:
    """Validate `user item rating` lines. An empty field means an extra space, so only NA is null."""
    parsed = _parse_fields(
        lines, F.split("line_text", " "), EXTRACT_SCHEMAS["rating_triplets"], ("NA",)
    )
    return CheckedLines.of(number_lines(parsed))


def parse_postings(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse postings lines into typed columns, with a rejection `reason` for invalid lines."""
    return _parse_fields(
        lines,
        csv_fields(F.col("line_text"), delimiter),
        DELIVERED_POSTING_COLUMNS,
        NULL_VALUES,
    )


def _value_columns(parsed: DataFrame) -> list[str]:
    return [name for name in parsed.columns if name not in QUARANTINE_COLUMNS]


def _parse_fields(
    lines: DataFrame, fields: Column, schema: Columns, null_values: tuple[str, ...]
) -> DataFrame:
    raw_fields = {name: F.get("_fields", index) for index, name in enumerate(schema)}
    cast_failures = [
        F.when(~text.isin(*null_values) & F.col(name).isNull(), name)
        for name, text in raw_fields.items()
    ]
    reason = (
        F.when(F.col("line_text") == "", "blank")
        .when(F.col("_fields").isNull(), "quoting")
        .when(F.size("_fields") != len(schema), "field_count")
        .when(F.col("bad_column").isNotNull(), "value")
    )
    # Keep the raw text only for rejected lines.
    return (
        lines.withColumn("_fields", fields)
        .withColumns(
            {
                name: try_cast_field(text, schema[name])
                for name, text in raw_fields.items()
            }
        )
        .withColumn(
            "bad_column",
            F.when(F.size("_fields") == len(schema), F.coalesce(*cast_failures)),
        )
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("_fields")
    )
