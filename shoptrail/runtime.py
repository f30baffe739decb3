"""SparkSession setup for the CLI. Library functions work with any session."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A run consists of many short jobs; these three reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    # With one open file per behavior, a partitioned write does not have to sort its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Event rows are narrow, so a default-sized partition has too many to fit in memory.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # For the same reason, even a few megabytes are worth parallelizing across all cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Target rows per task for operations that buffer their rows in memory.
TASK_ROWS_SETTING = "spark.shoptrail.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    session_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("shoptrail").config(map=session_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in session_conf and not cluster_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses every core and keeps the rows per task bounded.

    Adaptive execution sizes partitions by compressed bytes, a poor proxy for the memory usage of
    narrow rows, and it never exceeds the configured number of shuffle partitions.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / get_rows_per_task(spark)),
    )
