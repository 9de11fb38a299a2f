"""Build a Spark session configured for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint at every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Longer jobs compile hundreds of stages and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and `spark-submit` configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lookup sizes are measured before broadcasting, so the threshold needs no safety margin.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Use a shuffled hash join to avoid sorting a large table when the other side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each Arrow batch sent to Python has several copies in off-heap memory, which is limited.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming deduplication keeps every visit in state, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `settings` override the defaults.

    Leave `master` unset under `spark-submit`. The jobs also run in an externally created session.
    """
    builder = SparkSession.builder.appName("patronage")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
