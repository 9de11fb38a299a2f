"""Strict field parsers for incoming text files.

Spark's casts and CSV reader accept padding, stray quotes and partial dates. Incoming files need
strict format validation instead, so that the sender can be told exactly which lines to fix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_VALUES = ("", "NA")

# Required text format for each column type. Year 0000 is invalid.
_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def csv_fields(line: Column, delimiter: str = ",") -> Column:
    """Parse a delimited line into unquoted fields, or null if its quoting is malformed."""
    fields = split_csv_record(line, delimiter)
    return F.when(line.contains('"'), F.transform(fields, unquoted)).otherwise(fields)


def split_csv_record(record: Column, delimiter: str, strict: bool = True) -> Column:
    """Split an RFC 4180 record into raw fields, or return null if its quoting is malformed.

    If `strict` is false, quotes are allowed inside fields that do not start with a quote.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"a delimiter is one character, and no quote or line end: {delimiter!r}"
        )
    sep = delimiter if delimiter.isalnum() else f"\\{delimiter}"
    # Possessive quantifiers never backtrack, so long fields match in linear time.
    field = '"(?:[^"]++|"")*+"|' + (f'[^"{sep}]*+' if strict else f'(?!")[^{sep}]*+')
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(f"{sep}({field})")
    )
    is_valid = record.rlike(rf"\A(?:{field})(?:{sep}(?:{field}))*+\z")
    return F.when(~record.contains('"'), F.split(record, sep)).when(
        is_valid, raw_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def has_value(text: Column) -> Column:
    """Check that a field is not one of the null markers in `NULL_VALUES`."""
    return ~text.isin(*NULL_VALUES)


def try_cast_field(text: Column, type_name: str) -> Column:
    """Cast a field to the given type, returning null for missing or invalid values."""
    if type_name == "string":
        return F.when(has_value(text), text)
    value = text.try_cast(type_name)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z")
    if type_name == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
