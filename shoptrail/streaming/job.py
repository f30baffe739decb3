"""Base class for streaming jobs: storage layout, trigger and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.change_table import ChangeTable
from shoptrail.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A job that processes a stream and writes the result to a table.

    Args:
        path: A directory on shared storage for the job's checkpoints and tables.
        trigger_interval: The time between micro-batches, such as ``"1 minute"``. If omitted, the
            job processes all available data and then stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        trigger_interval: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.rules = rules
        self.every = trigger_interval

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def run(self, stream: DataFrame) -> DataFrame:
        """Run the job to completion and return its output. If one query fails, all are stopped."""
        queries = self.start(stream)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _append_to_files(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to the Parquet directory ``name``. The sink's metadata log makes it exactly-once."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return self._start(writer.partitionBy(*partition_by), name)

    def _commit_batches(
        self,
        df: DataFrame,
        table: ChangeTable,
        commit: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``commit`` on each batch's new and updated rows to write that version of ``table``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch is already committed, but must still run to checkpoint its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark):
                commit(batch_df, batch_id)

        return self._start(
            df.writeStream.outputMode("update").foreachBatch(process_batch), "commits"
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.path}/checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
