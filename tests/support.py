"""Test helpers for building DataFrames, comparing results and computing reference outputs."""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail import schemas
from shoptrail.rules import DEFAULT_RULES
from shoptrail.specs import with_definitions

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, rows, schema: str = schemas.EVENTS) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, ordering nulls first and comparing float values last."""

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_rows(result)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, other in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, row, other)) and len(row) == len(
            other
        ), f"{row} != {other}"


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions and return its sorted rows."""
    return collect_rows(run_sql(data_dir, with_definitions(statement)))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def reference_sessions(
    rows, gap=DEFAULT_RULES.gap, per_behavior=False
) -> dict[tuple, list[list[int]]]:
    """Sessionize valid rows into lists of timestamps, keyed by user and optionally behavior."""
    timestamps_by_key = defaultdict(list)
    for user, _, behavior, ts in {(row[0], row[1], row[3], row[4]) for row in rows}:
        timestamps_by_key[(user, behavior) if per_behavior else (user,)].append(ts)
    sessions = {}
    for key, timestamps in timestamps_by_key.items():
        sessions[key] = [[min(timestamps)]]
        for prev_ts, ts in itertools.pairwise(sorted(timestamps)):
            if ts - prev_ts > gap:
                sessions[key].append([])
            sessions[key][-1].append(ts)
    return sessions


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


class Shuffle(NamedTuple):
    rows: int
    partitions: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return the row and partition counts of each shuffle."""

    def find_shuffles(node) -> Iterator[Shuffle]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            yield from find_shuffles(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from find_shuffles(node.plan())
        elif node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield Shuffle(row_count, node.numPartitions())
        for index in range(children.size()):
            yield from find_shuffles(children.apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(find_shuffles(plan))


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Record the row count of each shuffle for every Parquet write inside the context."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        shuffle_sizes.extend(shuffle.rows for shuffle in collect_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffle_sizes
