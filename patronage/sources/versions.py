"""Versioned output folders that replace a stored result without deleting any files.

Each run writes the next numbered subfolder (`v000001`, `v000002` and so on), and the latest complete
one is the current version. A failed rerun therefore leaves the last good result in place, and a
successful one does not affect concurrent readers. Superseded versions can be expired freely.

For readers that do not use this library, the one-line `_CURRENT` file names the subfolder to read.
"""

import logging
import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from patronage.sources.folders import exists, subfolders, write_text

logger = logging.getLogger(__name__)

POINTER_FILE = "_CURRENT"

WriteFn = Callable[[str], None]


def publish(spark: SparkSession, folder: str, write_fn: WriteFn) -> str:
    """Write a new version with `write_fn`, mark it as current and return its path."""
    path = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    write_fn(path)
    write_text(spark, f"{folder}/{POINTER_FILE}", path.rpartition("/")[2] + "\n")
    logger.info("published %s", path)
    return path


def publish_if_changed(
    spark: SparkSession, folder: str, write_fn: WriteFn, input_fingerprint: str
) -> str:
    """Return the current version's path, publishing first unless it matches `input_fingerprint`."""
    path = _find_latest_complete_version(spark, folder)
    if path is None or not exists(spark, f"{path}/_from_{input_fingerprint}"):
        path = publish(spark, folder, write_fn)
        write_text(spark, f"{path}/_from_{input_fingerprint}", "")
    return path


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if `path` holds a published result, else `path` itself."""
    return (
        current_version_path(spark, path)
        if exists(spark, f"{path}/{POINTER_FILE}")
        else path
    )


def current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version in `folder`, or raise if there is none."""
    path = _find_latest_complete_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no finished result is stored in {folder}")
    return path


def _find_latest_complete_version(spark: SparkSession, folder: str) -> str | None:
    paths = (
        _version_path(folder, version)
        for version in sorted(_list_version_numbers(spark, folder), reverse=True)
    )
    return next((path for path in paths if exists(spark, f"{path}/_SUCCESS")), None)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name[1:])
        for name in subfolders(spark, folder)
        if re.fullmatch(r"v\d+", name)
    ]


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"
