"""Event log I/O: headerless CSV for raw input, Parquet partitioned by behavior downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.rules import BEHAVIORS
from shoptrail.sources import filesystem

# Preserve whitespace: " pv" must reach the cleaning step untrimmed so that it is rejected there.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disable dictionary encoding for IDs and timestamps, which rarely repeat within a page. Building
# dictionaries only to fall back to plain encoding takes a third of the write time.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (
        "user_id",
        "item_id",
        "timestamp",
        "session_id",
        "session_start",
        "session_end",
    )
}


def read_event_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read a headerless CSV log. A missing path fails immediately, a malformed line when parsed.

    ``mode`` is Spark's parse mode. To keep malformed lines for inspection, use ``plans.ingest``.
    """
    return (
        spark.read.schema(schemas.EVENTS).options(mode=mode, **_CSV_DIALECT).csv(path)
    )


def write_event_csv(events: DataFrame, path: str) -> None:
    """Write events to a new directory in the format that ``read_event_csv`` expects."""
    events.select(schemas.EVENT_COLUMNS).write.options(**_CSV_DIALECT).csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, overwriting all existing data at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


def write_by_behavior(events: DataFrame, path: str) -> None:
    """Write valid events as Parquet, partitioned by behavior."""
    write_table(events.select(schemas.EVENT_COLUMNS), path, ["behavior_type"])


def read_by_behavior(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions written by ``write_by_behavior``; an empty log has none."""
    return spark.read.schema(schemas.EVENTS).parquet(path).select(schemas.EVENT_COLUMNS)


def read_partitions(
    spark: SparkSession, path: str, behaviors: Sequence[str] = BEHAVIORS
) -> DataFrame:
    """Read the given behaviors as one table, without listing or opening the other partitions.

    Missing partitions are skipped.

    Raises:
        FileNotFoundError: If none of the requested partitions exists.
    """
    requested_dirs = [
        f"{path}/behavior_type={name}" for name in dict.fromkeys(behaviors)
    ]
    existing_dirs = [d for d in requested_dirs if filesystem.exists(spark, d)]
    if not existing_dirs:
        raise FileNotFoundError(f"{path} has none of the partitions {list(behaviors)}")
    reader = spark.read.schema(schemas.EVENTS).option("basePath", path)
    return reader.parquet(*existing_dirs).select(schemas.EVENT_COLUMNS)


def get_table_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a Parquet table's data files, using only the file listing."""
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.parquet", recursiveFileLookup=True).load(
        path
    )
    return files.agg(F.sum("length")).first()[0] or 0
