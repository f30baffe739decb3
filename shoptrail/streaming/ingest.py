"""Streaming ingestion and cleaning of incoming CSV files and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.plans import ingest
from shoptrail.streaming.feed import EVENT_TIME, OnTimeFeedJob, timely_events
from shoptrail.streaming.job import StreamJob


class CsvExtract(StreamJob):
    """Writes a text stream's valid rows, partitioned by behavior, and quarantines the rest."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        lines = ingest.classify_lines(ingest.text_to_lines(stream), self.rules)
        return [self._append_to_files(lines, "lines", ingest.PARTITION_COLUMNS)]

    def read(self) -> DataFrame:
        return ingest.read_valid_rows(self.spark, f"{self.path}/lines").select(
            schemas.EVENT_COLUMNS
        )

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined lines with their source file and rejection reason."""
        return ingest.read_quarantine(self.spark, f"{self.path}/lines").drop("line_id")


class FeedDedup(OnTimeFeedJob):
    """Deduplicates and stores the feed's on-time events."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        events = timely_events(stream, self.rules).drop(EVENT_TIME)
        return [self._append_to_files(events, "events"), self._set_aside(stream)]

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.EVENTS).parquet(f"{self.path}/events")
