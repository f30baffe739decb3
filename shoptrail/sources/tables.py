"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log, which is unordered and contains invalid and duplicate rows."""
    return _read(spark, data_dir, "behavior_log", schemas.EVENTS)


def behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages received after the log cutoff, with their delivery and arrival time."""
    return _read(spark, data_dir, "behavior_feed", schemas.FEED)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of the collectors' CSV files."""
    return _read(spark, data_dir, "csv_lines", schemas.CSV_LINES)


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON records saved by previous pipeline runs."""
    return _read(spark, data_dir, "run_records", schemas.RUN_RECORDS)


def excluded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained account exclusion list."""
    return _read(spark, data_dir, "excluded_users", schemas.EXCLUDED_USERS)


def account_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bot labels that staff assigned to reviewed accounts."""
    return _read(spark, data_dir, "account_reviews", schemas.ACCOUNT_REVIEWS)


def final_table(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Read a previous run's final table, stored as ``final_table_<version>``."""
    return _read(spark, data_dir, f"final_table_{version}", schemas.SESSIONIZED_EVENTS)
