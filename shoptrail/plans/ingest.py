"""Ingestion of CSV files with bad records: valid rows are stored, other lines are quarantined.

Both are written to one directory in a single pass, so they are committed together::

    status=valid/behavior_type=pv/...    parsed rows
    status=invalid/...                   raw lines that parse but fail validation
    status=malformed/...                 raw lines that do not parse
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail import schemas
from shoptrail.operators.lines import VALID, parse_lines
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.event_files import write_table

PARTITION_COLUMNS = ["status", "behavior_type"]
_SCHEMA = f"{schemas.CSV_LINES}, status STRING, {schemas.EVENTS}"


def text_to_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming Spark text source."""
    return text_df.select("_metadata.file_name", col("value").alias("line"))


def classify_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop empty lines, keeping the parsed values of valid lines and the raw text of the rest."""
    is_valid = col("status") == VALID
    values = {name: when(is_valid, col(name)) for name in schemas.EVENT_COLUMNS}
    parsed = parse_lines(lines.filter(col("line") != ""), rules)
    return parsed.withColumns({**values, "line": when(~is_valid, col("line"))})


def ingest(lines: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Ingest rows of ``file_name``, ``line`` and optional ``line_id``, overwriting ``path``."""
    write_table(classify_lines(lines, rules), path, PARTITION_COLUMNS)


def read_valid_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows with their source file name and line ID."""
    df = spark.read.schema(_SCHEMA).parquet(path).filter(col("status") == VALID)
    return df.select("line_id", "file_name", "status", *schemas.EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their source file, raw text and rejection reason."""
    df = spark.read.schema(_SCHEMA).parquet(path).filter(col("status") != VALID)
    return df.select("line_id", "file_name", "line", "status")


def read_line_statuses(
    spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the status of each ingested line, along with any values that could be parsed."""
    columns = ["line_id", "status", *schemas.EVENT_COLUMNS]
    rejected = parse_lines(read_quarantine(spark, path), rules)
    return (
        read_valid_rows(spark, path)
        .select(columns)
        .unionByName(rejected.select(columns))
    )
