"""Reports on the table of saved run records: history, consistency, slowdowns and comparisons."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    map_values,
    shiftright,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.clock import DAY, floor_to_multiple
from shoptrail.functions.json_values import (
    as_integer,
    as_number,
    is_single_json_object,
    parse_object,
)
from shoptrail.functions.metrics import percentage, round_half_even
from shoptrail.operators.ordered import previous, with_previous
from shoptrail.plans import run_record
from shoptrail.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maps each stage to the record field that holds its elapsed seconds.
TIMING_FIELDS = {
    "total": "total_elapsed_seconds",
    "extract": "extract.elapsed",
    "dedup": "transform.dedup.elapsed",
    "session": "transform.session.elapsed",
    "abnormal": "transform.abnormal.elapsed",
    "load": "load.elapsed",
}
METRICS = [
    *(f"{stage}_seconds" for stage in TIMING_FIELDS),
    "final_row_count",
    "file_size_mb",
]

_COUNT_TYPE = "decimal(38,0)"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``record`` struct, or null if it is not a single JSON object.

    Numeric fields are parsed as variants so that a type mismatch in one does not affect the others.
    """
    record_schema = run_record.schema(count="VARIANT", number="VARIANT")
    return records.withColumn("record", parse_object(col("body"), record_schema))


def run_history(records: DataFrame) -> DataFrame:
    """Return one row of timings and output size per readable run, warning if any are skipped."""
    flattened = parse_records(records).select(
        "run_id",
        "log_id",
        "code_version",
        "saved_ts",
        col("record").isNotNull().alias("readable"),
        col("record.pipeline_date").alias("run_date"),
        *(
            as_number(col(f"record.{field}")).alias(f"{stage}_seconds")
            for stage, field in TIMING_FIELDS.items()
        ),
        as_integer(col("record.load.row_count")).alias("final_row_count"),
        as_number(col("record.load.file_size_mb")).alias("file_size_mb"),
    )
    runs = materialize(flattened, "run-history", unreadable=count_if(~col("readable")))
    if runs.measured["unreadable"]:
        logger.warning(
            "skipped %d of %d run records as unreadable; unreadable_records lists them",
            runs.measured["unreadable"],
            runs.rows,
        )
    return runs.frame.filter("readable").drop("readable")


def unreadable_records(records: DataFrame) -> DataFrame:
    """List the runs that other reports skip because their record is ``empty`` or ``damaged``."""
    reason = when(col("body").rlike(r"\S"), "damaged").otherwise("empty")
    unreadable = records.filter(~is_single_json_object(col("body")))
    return unreadable.select(
        "run_id", "log_id", "code_version", "saved_ts", reason.alias("fault")
    )


def record_checks(records: DataFrame) -> DataFrame:
    """Reconcile each record's row counts across stages. A check is null if a count is missing."""

    def get_count(field: str) -> Column:
        return as_integer(col(f"record.{field}")).cast(_COUNT_TYPE)

    partitions = map_values("record.extract.partitions")
    partition_rows = aggregate(
        partitions, lit(0).cast(_COUNT_TYPE), lambda acc, x: acc + as_integer(x["rows"])
    )
    valid = get_count("extract.valid_rows")
    labeled = get_count("transform.session.total_rows")
    loaded = get_count("load.row_count")
    bots = get_count("transform.abnormal.abnormal_user_count")
    checks = {
        "readable": col("record").isNotNull(),
        "extract_ok": get_count("extract.raw_rows")
        == valid + get_count("extract.filtered_rows"),
        "partitions_ok": when(F.size(partitions) > 0, partition_rows == valid),
        "dedup_ok": get_count("transform.dedup.rows_before") == valid,
        "session_ok": labeled == get_count("transform.dedup.rows_after"),
        "load_ok": when(bots > 0, loaded < labeled).when(bots <= 0, loaded == labeled),
    }
    return parse_records(records).withColumns(checks).select("run_id", *checks)


def slowdowns(records: DataFrame, lookback_runs: int = 5) -> DataFrame:
    """Compare each stage's duration with its recent median for the same log and code version."""
    timing_cols = [col(f"{stage}_seconds").alias(stage) for stage in TIMING_FIELDS]
    timings = (
        run_history(records)
        .unpivot(
            ["run_id", "log_id", "code_version", "saved_ts"],
            timing_cols,
            "stage",
            "seconds",
        )
        .filter(col("seconds") > 0)
    )
    with_history = with_previous(
        timings,
        keys=["log_id", "code_version", "stage"],
        order=["saved_ts", "run_id"],
        block=floor_to_multiple(col("saved_ts"), DAY),
        carry=["seconds"],
        depth=lookback_runs,
    )
    prior_timings = array(
        *(previous("seconds", lag) for lag in range(1, lookback_runs + 1))
    )
    return (
        with_history.filter(previous("seconds").isNotNull())
        .withColumn("recent", sort_array(array_compact(prior_timings)))
        .select(
            "run_id",
            "stage",
            "seconds",
            _sorted_median(col("recent")).alias("usual_seconds"),
        )
        .withColumn("slowdown", col("seconds") / col("usual_seconds"))
    )


def _sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = F.size(sorted_values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2


def latest_run_pairs(
    records: DataFrame, baseline: str = "v1", candidate: str = "v2"
) -> DataFrame:
    """Return the latest ``baseline`` and ``candidate`` metrics for each log with a readable run."""

    def get_latest_run(version: str) -> Column:
        run = struct("saved_ts", "run_id", *METRICS)
        return F.max(when(col("code_version") == version, run))

    aggs = get_latest_run(baseline).alias("baseline"), get_latest_run(candidate).alias(
        "candidate"
    )
    return run_history(records).groupBy("log_id").agg(*aggs)


def comparison(pairs: DataFrame) -> DataFrame:
    """Return one row per metric for each log that has both runs.

    ``change_pct`` is negative when the v2 value is lower, e.g. when v2 is faster.
    """
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            col("baseline")[name].cast("double").alias("v1_value"),
            col("candidate")[name].cast("double").alias("v2_value"),
        )
        for name in METRICS
    ]
    difference = col("v2_value") - col("v1_value")
    change_pct = round_half_even(percentage(difference, col("v1_value")), 1)
    return (
        pairs.dropna(subset=["baseline", "candidate"])
        .select("log_id", inline(array(*metric_structs)))
        .withColumn("change_pct", when(difference.isNotNull(), change_pct))
    )


def incomparable_logs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """List the logs excluded from ``comparison``, flagging which versions have a readable run."""
    logs = records.select("log_id").distinct().join(pairs, "log_id", "left")
    return logs.select(
        "log_id",
        col("baseline").isNotNull().alias("has_v1"),
        col("candidate").isNotNull().alias("has_v2"),
    ).filter(~(col("has_v1") & col("has_v2")))


def save_comparison(
    records: DataFrame, path: str, baseline: str = "v1", candidate: str = "v2"
) -> DataFrame:
    """Save ``comparison`` and ``incomparable_logs`` as JSON under ``path``; return the former."""
    pairs = materialize(
        latest_run_pairs(records, baseline, candidate), "run-pairs"
    ).frame
    report = comparison(pairs)
    report.write.mode("overwrite").json(f"{path}/comparison", ignoreNullFields=False)
    incomparable_logs(records, pairs).write.mode("overwrite").json(
        f"{path}/incomparable_logs"
    )
    return records.sparkSession.read.schema(report.schema).json(f"{path}/comparison")
