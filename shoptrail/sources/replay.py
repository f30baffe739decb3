"""Replay archived tables in their original file formats.

This runs historical data through the file-based and streaming jobs, for example to backfill after
a rule change. Rows pass through unchanged.
"""

import math
import time

from pyspark.sql import DataFrame

from shoptrail import schemas
from shoptrail.sources import filesystem
from shoptrail.sources.event_files import write_event_csv
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.sorted_files import MAX_FILES, write_sorted

ROWS_PER_FILE = 1_000_000


def stage_log_as_csv(log: DataFrame) -> str:
    """Write an archived log to scratch space as headerless CSV and return the path."""
    path = new_scratch_path(log.sparkSession, "log-csv")
    write_event_csv(log, path)
    return path


def feed_as_stream(feed: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream an archived feed in arrival order, in about ``num_batches`` micro-batches.

    The file source orders files by modification time, so batches are written sequentially.
    """
    spark = feed.sparkSession
    staging_dir = new_scratch_path(spark, "feed-sorted")
    input_dir = new_scratch_path(spark, "feed-inbox")
    write_sorted(
        feed, staging_dir, ["arrived_ts", "message_id"], _file_count(feed, num_batches)
    )
    files = filesystem.glob(spark, f"{staging_dir}/part-*")
    files_per_batch = math.ceil(len(files) / num_batches)
    for offset in range(0, len(files), files_per_batch):
        # Some file systems store mtimes in whole seconds, and batches must not share an mtime.
        if (
            offset
            and filesystem.get_latest_mtime(spark, f"{input_dir}/part-*") % 1000 == 0
        ):
            time.sleep(1)
        batch = spark.read.schema(schemas.FEED).parquet(
            *files[offset : offset + files_per_batch]
        )
        batch.repartition(files_per_batch).write.mode("append").parquet(input_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schemas.FEED).parquet(input_dir)


def lines_as_stream(lines: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream archived CSV lines as text, unordered, in about ``num_batches`` micro-batches.

    Lines are repartitioned into evenly sized files, regardless of skew in the original files.
    """
    input_dir = new_scratch_path(lines.sparkSession, "csv-inbox")
    num_files = _file_count(lines, num_batches)
    lines.select("line").repartition(num_files).write.text(input_dir)
    reader = lines.sparkSession.readStream
    return reader.option("maxFilesPerTrigger", math.ceil(num_files / num_batches)).text(
        input_dir
    )


def _file_count(df: DataFrame, num_batches: int) -> int:
    files_per_batch = math.ceil(max(df.count(), 1) / num_batches / ROWS_PER_FILE)
    return min(files_per_batch * num_batches, MAX_FILES)
