"""Batch jobs over a directory of input tables. They write to scratch space and return the result."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.bots import screen_users
from shoptrail.operators.cleaning import clean, deduplicate
from shoptrail.operators.funnel import stage_flags
from shoptrail.operators.grids import single_row
from shoptrail.operators.joins import exclude_users
from shoptrail.plans import differences, exports, ingest, run_record, steps
from shoptrail.plans.checks import check_final_table
from shoptrail.plans.run import BatchRun, new_run_id, run
from shoptrail.rules import FUNNEL_STAGES
from shoptrail.sources import tables
from shoptrail.sources.event_files import read_by_behavior
from shoptrail.sources.replay import stage_log_as_csv
from shoptrail.sources.scratch import new_scratch_path


def create_scratch_run(spark: SparkSession) -> BatchRun:
    """Create a batch run with its output and temp directories in scratch space."""
    return BatchRun(
        spark, new_scratch_path(spark, "output"), new_scratch_path(spark, "temp")
    )


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log as CSV, run the full pipeline on it and return the final table."""
    batch = create_scratch_run(spark)
    run(
        spark,
        stage_log_as_csv(tables.behavior_log(spark, data_dir)),
        batch.output_dir,
        batch.temp_dir,
    )
    return batch.final_table()


def extract_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage on a CSV copy of the log and return the cleaned rows."""
    batch = create_scratch_run(spark)
    batch.extract(stage_log_as_csv(tables.behavior_log(spark, data_dir)))
    return read_by_behavior(spark, batch.folder("cleaned"))


def transform_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage on the extracted log and return its audit metrics as one row."""
    batch = create_scratch_run(spark)
    batch.extract(tables.behavior_log(spark, data_dir))
    audit = batch.transform()
    dedup_audit = audit["dedup"]
    abnormal_audit = audit["abnormal"]
    stages = zip(FUNNEL_STAGES, audit["funnel"]["stages"])
    return single_row(
        spark,
        rows_before=dedup_audit["rows_before"],
        rows_after=dedup_audit["rows_after"],
        dup_count=dedup_audit["dup_count"],
        session_count=audit["session"]["session_count"],
        **{f"{stage.stem}_count": row["users"] for stage, row in stages},
        abnormal_user_count=abnormal_audit["abnormal_user_count"],
        global_users=abnormal_audit["global_users"],
        abnormal_ratio=abnormal_audit["abnormal_ratio"],
    )


def load_final_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage on the transformed log and return its row counts and output size."""
    batch = create_scratch_run(spark)
    batch.extract(tables.behavior_log(spark, data_dir))
    batch.transform()
    audit = batch.load()
    metric_names = ("row_count", "removed_rows", "file_size_bytes", "file_size_mb")
    return single_row(spark, **{name: audit[name] for name in metric_names})


def final_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the log and return the violations found in the final table."""
    batch = create_scratch_run(spark)
    batch.complete(tables.behavior_log(spark, data_dir), new_run_id())
    return check_final_table(batch.final_table())


def save_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the log and return the counts from the saved run record."""
    batch = create_scratch_run(spark)
    batch.complete(tables.behavior_log(spark, data_dir), new_run_id())
    return run_record.read(spark, batch.records_folder).select(
        "version",
        "extract.raw_rows",
        "extract.valid_rows",
        "extract.filtered_rows",
        "transform.dedup.rows_after",
        "transform.dedup.dup_count",
        "transform.session.session_count",
        "transform.abnormal.abnormal_user_count",
        "transform.abnormal.global_users",
        "load.row_count",
    )


def dedup_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated events, partitioned by behavior, and return the written rows."""
    path = new_scratch_path(spark, "deduplicated")
    valid_rows = clean(tables.behavior_log(spark, data_dir))
    steps.save_deduplicated(
        deduplicate(valid_rows), steps.count_rows_by_behavior(valid_rows), path
    )
    return read_by_behavior(spark, path)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with their inter-event gap and session ID, and return the written rows."""
    path = new_scratch_path(spark, "sessionized")
    steps.save_sessionized(clean(tables.behavior_log(spark, data_dir)), path)
    return spark.read.schema(schemas.SESSIONIZED_EVENTS).parquet(path)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log's view, save and buy funnel as CSV and return the exported rows."""
    path = new_scratch_path(spark, "funnel")
    steps.save_funnel(stage_flags(clean(tables.behavior_log(spark, data_dir))), path)
    return spark.read.csv(path, schemas.FUNNEL, header=True)


def detect_abnormal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bot-like users with their abnormal session counts."""
    path = new_scratch_path(spark, "flagged-users")
    steps.save_flagged_users(
        screen_users(clean(tables.behavior_log(spark, data_dir))), path
    )
    return spark.read.schema(schemas.FLAGGED_USERS).parquet(path)


def exclude_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's valid rows, filtering out users on the exclusion list."""
    valid_rows = clean(tables.behavior_log(spark, data_dir))
    return exclude_users(valid_rows, tables.excluded_users(spark, data_dir))


def ingest_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the collectors' CSV lines and return the ingestion status of each line."""
    path = new_scratch_path(spark, "ingested")
    ingest.ingest(tables.csv_lines(spark, data_dir), path)
    return ingest.read_line_statuses(spark, path)


def export_sorted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log sorted by user and time and return an index of each user's position."""
    path = new_scratch_path(spark, "sorted-log")
    exports.export_sorted(tables.behavior_log(spark, data_dir), path)
    return exports.build_user_index(spark, path)


def export_sorted_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final table sorted by user and time and return its rows with their positions."""
    log = tables.behavior_log(spark, data_dir)
    return exports.export_sorted_final(log, new_scratch_path(spark, "sorted-final"))


def compare_final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the v2 final table against v1; save and return the missing, extra and changed rows."""
    baseline, candidate = (
        tables.final_table(spark, data_dir, version) for version in ("v1", "v2")
    )
    return differences.save_differences(
        baseline, candidate, new_scratch_path(spark, "differences")
    )


def sample_whole_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full histories of a 10% sample of users and return one summary row per user."""
    log = tables.behavior_log(spark, data_dir)
    return exports.export_sample(log, new_scratch_path(spark, "sample"))
