"""Row-level diff of the final tables of two runs, since equal counts do not imply equal rows."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, explode, lit, when

from shoptrail.operators.joins import apply_per_key
from shoptrail.runtime import estimate_num_partitions
from shoptrail.schemas import EVENT_KEY
from shoptrail.sources import filesystem
from shoptrail.sources.event_files import write_table

logger = logging.getLogger(__name__)

SUMMARY_FILE = "_summary.json"

_VALUE_COLUMNS = ["category_id", "timediff", "is_new_session", "session_id"]


def differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row per event key whose rows or duplicate counts differ between the tables.

    The ``status`` is ``missing`` (only in ``first``), ``extra`` (only in ``second``) or
    ``changed``, in which case ``changed_columns`` lists the columns whose sets of values differ.
    Comparisons are null-safe.

    After one shuffle by key into fixed-size partitions, each row is counted once as a whole and
    once per value column. Hot keys are processed separately, across many tasks.
    """
    tagged_tables = [
        table.select(*EVENT_KEY, *_VALUE_COLUMNS, lit(version == 1).alias("in_first"))
        for version, table in enumerate((first, second), 1)
    ]
    both = tagged_tables[0].union(tagged_tables[1])
    num_partitions = estimate_num_partitions(
        both.sparkSession, (1 + len(_VALUE_COLUMNS)) * both.count()
    )
    return apply_per_key(both, EVENT_KEY, _find_mismatched_keys, num_partitions)


def _find_mismatched_keys(both: DataFrame) -> DataFrame:
    aspect = col("aspect")
    v1_rows = col("v1_rows")
    v2_rows = col("v2_rows")
    is_full_row = aspect == "row"
    is_unmatched = (v1_rows == 0) | (v2_rows == 0)
    changed_cols = (
        when(bool_or(is_unmatched & (aspect == name)), name) for name in _VALUE_COLUMNS
    )
    status = (
        when(v2_rows == 0, "missing").when(v1_rows == 0, "extra").otherwise("changed")
    )
    row_counts = both.groupBy(*EVENT_KEY, *_VALUE_COLUMNS).agg(
        count_if("in_first").alias("v1_rows"),
        count_if(~col("in_first")).alias("v2_rows"),
    )
    return (
        row_counts.withColumn("aspect", explode(lit(["row", *_VALUE_COLUMNS])))
        .groupBy(
            *EVENT_KEY,
            aspect,
            *(
                when(is_full_row | (aspect == name), col(name))
                for name in _VALUE_COLUMNS
            ),
        )
        .agg(F.sum(v1_rows).alias("v1_rows"), F.sum(v2_rows).alias("v2_rows"))
        .filter(is_full_row | is_unmatched)
        .groupBy(EVENT_KEY)
        .agg(
            bool_or(v1_rows != v2_rows).alias("differs"),
            F.sum(when(is_full_row, v1_rows)).alias("first_rows"),
            F.sum(when(is_full_row, v2_rows)).alias("second_rows"),
            concat_ws(",", *changed_cols).alias("listed"),
        )
        .filter("differs")
        .withColumnsRenamed({"first_rows": "v1_rows", "second_rows": "v2_rows"})
        .select(
            *EVENT_KEY,
            status.alias("status"),
            v1_rows,
            v2_rows,
            when(status == "changed", col("listed")).alias("changed_columns"),
        )
    )


def save_differences(first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Write and return the diff. Also log and save a summary of row counts and table equality."""
    spark = first.sparkSession
    diff = differences(first, second)
    write_table(diff, path)
    saved = spark.read.schema(diff.schema).parquet(path)
    summary = {
        "v1_rows": first.count(),
        "v2_rows": second.count(),
        "equal": saved.isEmpty(),
    }
    filesystem.write_text(spark, f"{path}/{SUMMARY_FILE}", json.dumps(summary))
    logger.info("compared final tables: %s", summary)
    return saved
