"""File system helpers for any storage Spark can read: local, HDFS or an object store."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden subfolders, or an empty list if `folder` is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under `folder` recursively."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a single small file, overwriting any existing contents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write `value` to a single small JSON file."""
    write_text(spark, path, json.dumps(value))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
