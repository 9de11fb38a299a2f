"""DuckDB SQL implementations of the file ingestion and export jobs."""

from patronage.plans.compose_sql import with_ctes
from patronage.plans.matrices_sql import CENTRED, SPLIT_ROWS

_TEXT = "nullif(nullif({0}, ''), 'NA')"
_BIGINT = "if(regexp_full_match({0}, '-?[0-9]+'), try_cast({0} AS BIGINT), NULL)"
_INT = _BIGINT.replace("BIGINT", "INT")
_DOUBLE = r"""
    if(regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
       AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)
"""
_FLAG = "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END"
_TIMESTAMP = """
    if(strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0} AND length({0}) = 19
       AND {0} NOT LIKE '0000%', try_cast({0} AS TIMESTAMP), NULL)
"""

# Parse each line of the CSV files with headers into a field array `f`, null if quoting is malformed.
_SPLIT_LINES = """
    SELECT *, line_no = min(line_no) OVER file AS is_header, first(f) OVER file AS header
    FROM (
        SELECT *, if(
            regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'),
            [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
             FOR x IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1)],
            NULL) AS f
        FROM extract_lines WHERE extract_name <> 'triplets'
    )
    WINDOW file AS (PARTITION BY extract_name, file_name ORDER BY line_no)
"""

_IS_LOADABLE = "NOT is_header AND line_text <> '' AND len(f) = len(header)"

LOADED_RECORDS = f"SELECT * FROM ({_SPLIT_LINES}) WHERE {_IS_LOADABLE}"

CATALOG_LOAD = f"""
    SELECT extract_name, count(DISTINCT file_name) AS n_files, count(*) FILTER ({_IS_LOADABLE}) AS n_rows,
           count(*) - n_files - n_rows AS n_rejected
    FROM ({_SPLIT_LINES}) GROUP BY extract_name
"""

CSV_SCHEMA_INFERENCE = with_ctes(
    f"""
    SELECT extract_name, column_no::INT AS column_no, column_name,
           CASE count(value) WHEN 0 THEN 'string'
                WHEN count({_BIGINT.format("value")}) THEN 'bigint'
                WHEN count({_DOUBLE.format("value")}) THEN 'double'
                WHEN count({_FLAG.format("value")}) THEN 'boolean'
                WHEN count({_TIMESTAMP.format("value")}) THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(value) AS n_values, count(line_no) - count(value) AS n_nulls
    FROM (
        SELECT *, {_TEXT.format("f[column_no]")} AS value
        FROM names LEFT JOIN records USING (extract_name)
    )
    GROUP BY extract_name, column_no, column_name
    """,
    names=f"""
        SELECT extract_name, generate_subscripts(header, 1) column_no, unnest(header) column_name
        FROM (SELECT extract_name, first(header ORDER BY file_name) AS header
              FROM ({_SPLIT_LINES}) GROUP BY ALL)
    """,
    records=LOADED_RECORDS,
)

_POSTING_FIELDS = {
    "member_id": _BIGINT,
    "points": _BIGINT,
    "source_id": _BIGINT,
    "point_type_id": _INT,
    "description": _TEXT,
    "point_ts": _TIMESTAMP,
}
_POSTING_VALUES = ", ".join(
    f"{cast_template.format(f'f[{position}]')} AS {name}"
    for position, (name, cast_template) in enumerate(_POSTING_FIELDS.items(), start=1)
)
_INVALID_POSTING_FIELD = " ".join(
    f"WHEN f[{position}] NOT IN ('', 'NA') AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(_POSTING_FIELDS, start=1)
)

VALIDATED_POSTINGS = f"""
    SELECT file_name, line_no, line_text, {_POSTING_VALUES},
           CASE WHEN len(f) <> 6 THEN NULL {_INVALID_POSTING_FIELD} END AS bad_column,
           CASE WHEN line_text = '' THEN 'blank' WHEN f IS NULL THEN 'quoting'
                WHEN len(f) <> 6 THEN 'field_count' WHEN bad_column NOT NULL THEN 'value'
           END AS reason
    FROM ({_SPLIT_LINES}) WHERE extract_name = 'points' AND NOT is_header
"""

CSV_SCAN = f"""
    SELECT file_name, {", ".join(_POSTING_FIELDS)} FROM ({VALIDATED_POSTINGS}) WHERE reason IS NULL
"""

EXTRACT_VALIDATION = f"""
    SELECT file_name, line_no, line_text, reason, bad_column
    FROM ({VALIDATED_POSTINGS}) WHERE reason IS NOT NULL
"""

FILE_ORDER_KEEP_FIRST = f"""
    SELECT *, count(*) OVER (PARTITION BY location_code) AS n_records
    FROM (
        SELECT {_BIGINT.format("f[1]")} AS location_code, {_TEXT.format("f[2]")} AS brand_code,
               file_name, line_no
        FROM ({LOADED_RECORDS}) WHERE extract_name = 'locations'
    )
    WHERE location_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY file_name, line_no) = 1
"""

DELIVERED_ENROLLMENT = f"""
    SELECT {_BIGINT.format("f[1]")} AS member_id, {_INT.format("f[2]")} AS account_close_key,
           {_FLAG.format("f[3]")} AS is_bns, {_FLAG.format("f[4]")} AS is_vcl,
           {_FLAG.format("f[5]")} AS is_prepaid
    FROM ({LOADED_RECORDS}) WHERE extract_name = 'enrollment'
"""

CARD_HOLDERS_FROM_TEXT = (
    f"SELECT * FROM ({DELIVERED_ENROLLMENT}) WHERE is_bns OR is_vcl"
)

CSV_SINK = "SELECT * FROM customer_detail"

PREDICTION_ROUNDTRIP = with_ctes(
    """
    SELECT user_id, item_id, rating, own_mean + item_offset AS prediction,
           (rating - prediction) ^ 2 AS squared_error
    FROM split
    LEFT JOIN (SELECT user_id, avg(rating) AS own_mean FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(centred) AS item_offset FROM train GROUP BY ALL) USING (item_id)
    WHERE split_role = 'test'
    """,
    split=SPLIT_ROWS,
    train=CENTRED.format(cells="FROM split WHERE split_role = 'train'"),
)

TRIPLET_SCAN = f"""
    SELECT file_name, {_BIGINT.format("f[1]")} AS user_id, {_BIGINT.format("f[2]")} AS item_id,
           {_DOUBLE.format("f[3]")} AS rating
    FROM (SELECT *, string_split(line_text, ' ') AS f FROM extract_lines)
    WHERE extract_name = 'triplets' AND len(f) = 3 AND (f[1] = 'NA' OR user_id IS NOT NULL)
      AND (f[2] = 'NA' OR item_id IS NOT NULL) AND (f[3] = 'NA' OR rating IS NOT NULL)
"""
