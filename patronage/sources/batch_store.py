"""Parquet tables that incremental jobs update atomically, one batch at a time.

A batch writes only its changed rows to new folders, then creates a single commit marker. Readers
see only committed folders, so a job that fails midway has no visible effect and can safely retry
the batch. Nothing is overwritten or deleted. A store supports only one writer at a time.

    commits/<batch>-<attempt>
    <table>/<batch>-<attempt>.changes    rows to append, or to upsert by key
    <table>/<batch>-<attempt>.whole      a full snapshot, which supersedes earlier folders
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.operators.selection import top_per_group
from patronage.parallel import run_concurrently
from patronage.sources.folders import make_folder, subfolders
from patronage.sources.schemas import Columns, to_ddl
from patronage.sources.tables import create_small_table

# Compact a keyed table into a snapshot once readers would have to merge this many folders.
MAX_CHANGE_SETS = 16


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table. Rows are upserted by `keys`; a table without keys is append-only."""

    name: str
    columns: Columns
    keys: tuple[str, ...] = ()


class BatchStore:
    """Manages the tables and commit log under one base folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there are no commits."""
        commits = subfolders(self.spark, f"{self.folder}/commits")
        return int(commits[-1].partition("-")[0]) if commits else -1

    def read(self, table: Table, only: Lookup | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to the keys in `only`."""
        versions = self.versions(table)
        return _get_latest_records(
            table, only.keep(versions) if only else versions
        ).drop("batch")

    def versions(self, table: Table) -> DataFrame:
        """Return every row version from the latest snapshot onward, with its `batch`."""
        schema = {**table.columns, "batch": "bigint"}
        folders = self._live_folders(table)
        if not folders:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*folders)

    def added_up(self, table: Table, increments: DataFrame) -> DataFrame:
        """Return the sum of the stored values and `increments` for each key in `increments`."""
        increment_lookup = Lookup(
            increments.select(*table.columns), *table.keys, null_safe=True
        )
        sums = [
            F.sum(name).alias(name) for name in table.columns if name not in table.keys
        ]
        combined = self.read(table, only=increment_lookup).unionByName(
            increment_lookup.table
        )
        return combined.groupBy(*table.keys).agg(*sums)

    def commit(
        self,
        batch: int,
        changes: Mapping[Table, DataFrame] | None = None,
        replacements: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Commit all writes atomically; a no-op if this batch or a later one is already committed."""
        if batch <= self.last_batch():
            return
        commit_id = f"{batch:012d}-{uuid4().hex}"

        def write_table(table: Table, df: DataFrame, kind: str) -> None:
            df = _with_batch_id(table, df, batch)
            if kind == "changes" and self._needs_compaction(table):
                df = _get_latest_records(table, self.versions(table).unionByName(df))
                kind = "whole"
            df.write.parquet(f"{self.folder}/{table.name}/{commit_id}.{kind}")

        run_concurrently(
            self.spark,
            *(
                partial(write_table, *entry, "changes")
                for entry in (changes or {}).items()
            ),
            *(
                partial(write_table, *entry, "whole")
                for entry in (replacements or {}).items()
            ),
        )
        make_folder(self.spark, f"{self.folder}/commits/{commit_id}")

    def _needs_compaction(self, table: Table) -> bool:
        return bool(table.keys) and len(self._live_folders(table)) >= MAX_CHANGE_SETS

    def _live_folders(self, table: Table) -> list[str]:
        commits = set(subfolders(self.spark, f"{self.folder}/commits"))
        live_paths: list[str] = []
        for name in subfolders(self.spark, f"{self.folder}/{table.name}"):
            commit_id, _, kind = name.partition(".")
            if commit_id not in commits:
                continue
            if kind == "whole":
                live_paths.clear()
            live_paths.append(f"{self.folder}/{table.name}/{name}")
        return live_paths


def _with_batch_id(table: Table, df: DataFrame, batch: int) -> DataFrame:
    df = df.withColumn("batch", F.lit(batch))
    schema = {**table.columns, "batch": "bigint"}
    return df.select(
        *(F.col(name).cast(type_name) for name, type_name in schema.items())
    )


def _get_latest_records(table: Table, versions: DataFrame) -> DataFrame:
    if not table.keys:
        return versions
    return top_per_group(versions, list(table.keys), [F.desc("batch")], 1, "_age").drop(
        "_age"
    )
