"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Use RocksDB because per-user state outgrows the executor heap. Tracking row counts would add a lookup per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_SETTINGS,
    # Listing a year of daily partitions is faster on the driver than in a job with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Jobs share parsing stages, so cache their generated code for reuse, including across streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to `spark-submit` and `settings`."""
    builder = SparkSession.builder.appName("bannerlake")
    if master:
        builder = builder.master(master)
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()
