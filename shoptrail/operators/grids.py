"""Literal rows and dimension grids for reports that need a row even where there is no data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def single_row(spark: SparkSession, **values: int | float | str) -> DataFrame:
    """Create a single-row DataFrame from the given values, casting integers to bigint."""
    columns = [
        (lit(value).cast("bigint") if isinstance(value, int) else lit(value)).alias(
            name
        )
        for name, value in values.items()
    ]
    return spark.range(1, numPartitions=1).select(columns)


def expand_grid(rows: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Return the Cartesian product of ``rows`` and small ``dimensions``, added as new columns."""
    for name, values in dimensions.items():
        rows = rows.withColumn(name, explode(lit(list(values))))
    return rows


def fill_grid(totals: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Return ``totals`` for every combination of ``dimensions``, with nulls where it is missing."""
    return expand_grid(single_row(totals.sparkSession), **dimensions).join(
        totals, list(dimensions), "left"
    )
