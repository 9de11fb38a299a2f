"""Helpers for building extracts and comparing results."""

import tracemalloc
from contextlib import contextmanager
from functools import cache, partial
from inspect import signature
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from patronage.parallel import run_concurrently
from patronage.sources.schemas import EXTRACT_SCHEMAS

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_extract_table(name, rows):
    columns = EXTRACT_SCHEMAS[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[type_name] for column, type_name in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_extracts(folder, **rows_by_extract):
    """Write all extracts as Parquet, using an empty table for any extract not provided."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            make_extract_table(name, rows_by_extract.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


@cache
def run_sql(statement, folder):
    """Run a DuckDB query over the extracts in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result):
    """Collect the rows of a DataFrame, Arrow table or iterable as deterministically sorted tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted


def assert_matches_sql(df, statement, folder):
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_same_rows(actual, expected)


def run_jobs_concurrently(spark, jobs, data_dir, output_dir=None):
    """Return results keyed by job. Jobs run concurrently because query planning dominates on small inputs."""

    def run_job(job):
        accepts_output_dir = "output_dir" in signature(job).parameters
        return (
            job(spark, data_dir, output_dir)
            if accepts_output_dir
            else job(spark, data_dir)
        )

    return dict(
        zip(jobs, run_concurrently(spark, *(partial(run_job, job) for job in jobs)))
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df, mode="simple"):
    """Return the `explain` output without capturing stdout, which other threads may write to."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def measure_peak_memory_mb(results):
    """Return peak Python and NumPy memory usage in MB while consuming and discarding `results`."""
    tracemalloc.start()
    try:
        for _ in results:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def make_cells_df(spark, ratings):
    """Build a DataFrame of rating triplets from `{user: {item: rating}}`."""
    rows = [
        (user, item, float(r))
        for user, item_ratings in ratings.items()
        for item, r in item_ratings.items()
    ]
    return spark.createDataFrame(make_extract_table("rating_triplets", rows))
