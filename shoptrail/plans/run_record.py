"""Build, save and read the JSON record of a run's audit metrics and timings."""

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds, xxhash64
from pyspark.sql.types import StructType

from shoptrail.plans.steps import Audit
from shoptrail.sources import filesystem

VERSION = "v2"
DESCRIPTION = (
    "shoptrail batch run. Repeats are removed in the session step's sort, and the dedup step only "
    "stores the result, so compare the sum of their seconds with other runs."
)


def schema(count: str = "BIGINT", number: str = "DOUBLE") -> str:
    """Return the run record's DDL schema, using the given types for count and decimal fields."""
    dedup_fields = (
        f"rows_before: {count}, rows_after: {count}, dup_count: {count}, "
        f"dup_ratio: {number}, elapsed: {number}"
    )
    return f"""STRUCT<
        pipeline_date: STRING, version: STRING, description: STRING,
        extract: STRUCT<
            raw_rows: {count}, valid_rows: {count}, filtered_rows: {count},
            filtered_ratio: {number}, elapsed: {number},
            partitions: MAP<STRING, STRUCT<rows: {count}, file: STRING, elapsed: {number}>>>,
        transform: STRUCT<
            dedup: STRUCT<{dedup_fields}, partitions: MAP<STRING, STRUCT<{dedup_fields}>>>,
            session: STRUCT<total_rows: {count}, session_count: {count}, elapsed: {number}>,
            funnel: STRING,
            abnormal: STRUCT<
                abnormal_user_count: {count}, global_users: {count},
                abnormal_ratio: {number}, elapsed: {number}>>,
        load: STRUCT<
            file_path: STRING, row_count: {count}, removed_rows: {count},
            file_size_mb: {number}, file_size_bytes: {count}, elapsed: {number}>,
        total_elapsed_seconds: {number}>"""


def build_run_record(
    extract_audit: Audit,
    transform_audit: Audit,
    load_audit: Audit,
    elapsed_seconds: float,
    run_date: datetime.date,
) -> Audit:
    """Combine the stage audits into one nested record, with the funnel formatted as a text table."""
    stages = transform_audit["funnel"]["stages"]
    table_rows = [list(stages[0]), *(stage.values() for stage in stages)]
    funnel_text = "\n".join(" | ".join(map(str, row)) for row in table_rows)
    return {
        "pipeline_date": run_date.isoformat(),
        "version": VERSION,
        "description": DESCRIPTION,
        "extract": extract_audit,
        "transform": {**transform_audit, "funnel": funnel_text},
        "load": load_audit,
        "total_elapsed_seconds": elapsed_seconds,
    }


def save(spark: SparkSession, record: Audit, path: str) -> Audit:
    """Write the run record unless one already exists at ``path``, and return the stored record."""
    if not filesystem.exists(spark, path):
        filesystem.write_text(
            spark, path, json.dumps(record, ensure_ascii=False, indent=2)
        )
    return json.loads(filesystem.read_text(spark, path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a run record file or directory as nested columns. Fails on missing or corrupt records."""
    return spark.read.json(
        path, StructType.fromDDL(schema()), multiLine=True, mode="FAILFAST"
    )


def read_as_history(
    spark: SparkSession, path: str, log_id: int, code_version: str
) -> DataFrame:
    """Read one log's run records as rows of the run history table used by ``reports.runs``."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("run_id"),
        lit(log_id).cast("bigint").alias("log_id"),
        lit(code_version).alias("code_version"),
        unix_seconds("_metadata.file_modification_time").alias("saved_ts"),
        col("value").alias("body"),
    )
