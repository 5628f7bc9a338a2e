"""SparkSession creation and the configuration that the library depends on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tidegate.rowsPerTask"
BROADCAST_ROWS_KEY = "spark.tidegate.broadcastRows"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Required for correctness: timestamps are parsed and formatted in UTC.
_REQUIRED_CONF = {"spark.sql.session.timeZone": "UTC"}

# These only affect performance, so values already set on the session take precedence.
_DEFAULT_CONF = {
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when writing to a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Parsing 1 MB of compressed records is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Let identical stages, such as those of an iterative algorithm, reuse one generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Keep window state off the executor heap and checkpoint only each batch's changes.
_CLUSTER_DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance-only settings that must be set at session startup.
_STARTUP_CONF = {
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tidegate",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session and configure it. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every feed reader calls this."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in (_DEFAULT_CONF | _default_conf_for_master(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _default_conf_for_master(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _CLUSTER_DEFAULT_CONF
    # Every micro-batch commits every state partition, and the default of 200 is meant for a cluster.
    return {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table of known size."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "1000000"))


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
