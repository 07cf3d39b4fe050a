"""Spark session setup."""

from pyspark.sql import SparkSession

# Applied to sessions the library creates. A streaming job compiles more classes per batch than the
# default codegen cache holds, and its sinks can reuse them only if they share a class loader.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Results depend on these, so they are always set. For example, in a time zone with daylight saving,
# a reading at 02:30 on the day of the transition would shift and get a different row key.
_REQUIRED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Set unless the session has its own value: split skewed joins, keep generated methods small enough
# for JIT compilation, and keep streaming state off-heap.
_TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, which underestimates partitions of near-identical rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, small files are worth splitting, and the default Hadoop-based checkpoint file
# manager spawns several processes per file on a local disk.
_LOCAL_TUNING_CONFIG = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "airshed",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings to an existing session. Every reader calls this."""
    for key, value in _REQUIRED_CONFIG.items():
        spark.conf.set(key, value)
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Without minPartitionNum, file splits depend on the number of active executors. Line numbering
    # and header detection require identical splits across two scans of the same files.
    defaults = {**_TUNING_CONFIG, "spark.sql.files.minPartitionNum": parallelism}
    if is_local_mode(spark):
        defaults |= {
            **_LOCAL_TUNING_CONFIG,
            "spark.sql.shuffle.partitions": parallelism,
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access this machine's disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"
