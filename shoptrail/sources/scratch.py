"""Materialize intermediate results to shared storage.

A result that is reused, or that feeds the next iteration of a loop, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, tolerates executor loss, and gives the
planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.sources.event_files import PARQUET_OPTIONS
from shoptrail.sources.filesystem import ManagedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], ManagedDirectory] = {}
_scope_dir: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


class Stored(NamedTuple):
    """A materialized DataFrame, with its row count and the metrics observed during the write."""

    frame: DataFrame
    rows: int
    measured: dict[str, Any]

    def select(self, *columns: str | Column) -> "Stored":
        """Return a copy projected to the given columns."""
        return self._replace(frame=self.frame.select(*columns))

    def renamed(self, **new_names: str) -> "Stored":
        """Return a copy with the given columns renamed."""
        return self._replace(frame=self.frame.withColumnsRenamed(new_names))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    scratch_dir = _scope_dir.get()
    if scratch_dir is None:
        cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
        if cache_key not in _application_dirs:
            _application_dirs[cache_key] = ManagedDirectory(
                spark, get_checkpoint_dir(spark)
            )
        scratch_dir = _application_dirs[cache_key]
    return f"{scratch_dir.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. No DataFrame may depend on it afterwards."""
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark))
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        scratch_dir.remove()


def materialize(frame: DataFrame, label: str, **aggregates: Column) -> Stored:
    """Write ``frame`` to scratch space, computing its row count and ``aggregates`` in one pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    observed_df = frame.observe(observation, count("*").alias("rows"), *metric_columns)
    observed_df.write.options(**PARQUET_OPTIONS).parquet(path)
    metrics = dict(observation.get)
    return Stored(
        spark.read.schema(frame.schema).parquet(path), metrics.pop("rows"), metrics
    )


def as_materialized(df: DataFrame) -> Stored:
    """Count a table that is already on storage and wrap it as a materialized result."""
    return Stored(df, df.count(), {})
