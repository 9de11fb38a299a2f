"""Concurrency and repartitioning helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps' Spark jobs concurrently and return their results in input order.

    Waits for all steps to finish before raising any error, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows by a hash of their identifying `keys`.

    Adaptive query execution sizes partitions by bytes and would coalesce them into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))
