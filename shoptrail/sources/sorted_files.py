"""Parquet tables that are globally sorted when their files are read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from shoptrail.runtime import get_shuffle_partitions

# Spark pads the partition ID in file names to five digits, so name order breaks beyond this.
MAX_FILES = 100_000


def write_sorted(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    num_files: int | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` sorted by ``order_by``, one range partition per file.

    Partitioning uses all the sort columns, so a skewed leading key spreads over several files.
    If ``num_files`` is omitted, adaptive query execution sizes the partitions.
    """
    if (num_files or get_shuffle_partitions(df.sparkSession)) > MAX_FILES:
        num_files = MAX_FILES
    partitioned_df = (
        df.repartitionByRange(num_files, *order_by)
        if num_files
        else df.repartitionByRange(*order_by)
    )
    writer = partitioned_df.sortWithinPartitions(*order_by).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("overwrite").parquet(path)


def read_with_position(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a sorted table and add ``position``, the 1-based row number across all files."""
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    # One row per file, so the window and the broadcast hold at most MAX_FILES rows.
    file_window = Window.orderBy("file_name")
    offsets = (
        df.groupBy("file_name")
        .count()
        .select(
            "file_name",
            (F.sum("count").over(file_window) - col("count")).alias("offset"),
        )
    )
    return (
        df.join(broadcast(offsets), "file_name")
        .withColumn("position", col("offset") + col("row_index") + 1)
        .drop("file_name", "row_index", "offset")
    )
