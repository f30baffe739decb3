"""Approximate aggregations using fixed-size sketches, for when exact counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    trunc,
    zeroifnull,
)

from shoptrail.functions.clock import local_date
from shoptrail.functions.events import stage_label
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.ordered import hour_block, previous, with_previous
from shoptrail.operators.sessions import build_session_table
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_KEY
from shoptrail.sources.event_files import write_table
from shoptrail.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14

# KLL sketch size (k). At this size, the rank error is below 0.001 with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

# Each task builds one sketch per group. These are first merged into this many buckets, which bounds
# the number of sketches read by each group's final merge regardless of log size.
MERGE_LANES = 1024

# Number of input splits whose frequent values are merged into one top-k list.
SPLITS_PER_SKETCH = 32

_SKETCH_SCHEMA = "category_id BIGINT, event_date DATE, audience BINARY"


def _clean_with_event_date(log: DataFrame, rules: Rules) -> DataFrame:
    return clean(log, rules).withColumn(
        "event_date", local_date(col("timestamp"), rules)
    )


def _merge_bucket() -> Column:
    return spark_partition_id() % MERGE_LANES


def build_audience_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact row count (``rows``) and HLL sketch of user IDs (``audience``)."""
    return (
        rows.withColumn("lane", _merge_bucket())
        .groupBy(*keys, "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", HLL_BITS).alias("audience"),
        )
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), hll_union_agg("audience").alias("audience"))
    )


def daily_funnel(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return exact row counts and estimated users per day and stage. Only sketches are shuffled."""
    keys = ["event_date", "stage"]
    return build_audience_sketches(
        _clean_with_event_date(log, rules).withColumn("stage", stage_label()), keys
    ).select(
        *keys,
        col("rows").alias("valid_rows"),
        hll_sketch_estimate("audience").alias("users_estimate"),
    )


def save_audience_sketches(
    log: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Write one HLL sketch of user IDs per category and day."""
    rows = _clean_with_event_date(log, rules).dropna(subset=["category_id"])
    write_table(
        build_audience_sketches(rows, ["category_id", "event_date"]).drop("rows"), path
    )


def weekly_reach(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct users per category and week (Monday to Sunday) using only saved sketches."""
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(path)
        .groupBy("category_id", trunc("event_date", "week").alias("week_start"))
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("users_estimate"),
        )
    )


def session_quantiles(
    log: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of session duration, events per session and inter-event gap."""
    valid_rows = clean(log, rules).select(EVENT_KEY)
    events = distinct_events(valid_rows)
    sessions = build_session_table(
        events, ["user_id"], rules.gap, behavior_num=count("*")
    )
    order_cols = ["timestamp", "behavior_type", "item_id"]
    event_gaps = with_previous(
        valid_rows, ["user_id"], order_cols, hour_block(), carry=["timestamp"]
    ).select((col("timestamp") - previous("timestamp")).alias("timediff"))

    def build_partial_sketches(df: DataFrame, measures: list[str]) -> DataFrame:
        return (
            df.unpivot([], measures, "measure", "value")
            .dropna()
            .withColumn("lane", _merge_bucket())
            .groupBy("measure", "lane")
            .agg(kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        )

    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    probabilities = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint("sketch", probabilities)
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        build_partial_sketches(sessions, ["session_duration", "behavior_num"])
        .unionByName(build_partial_sketches(event_gaps, ["timediff"]))
        .groupBy("measure")
        .agg(merged_sketch.alias("sketch"))
        .select(
            "measure", explode(estimates_by_percentile).alias("percentile", "estimate")
        )
    )


def heavy_hitters(
    log: DataFrame, inverse_support: int = 500, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find users, items and categories that occur in over ``1 / inverse_support`` of valid rows.

    A single scan builds a frequent-items sketch per column for each group of input splits. Their
    top-k counts are then summed by value, so the number of sketches merged per task does not grow
    with the log. The estimation error is below 20% of the support threshold and the cutoff is 75%
    of it, so no value above the threshold is missed and none below half of it is reported.
    """
    columns = ["user_id", "item_id", "category_id"]

    def approx_top_k(name: str) -> Column:
        return call_function(
            "approx_top_k",
            col(name),
            lit(12 * inverse_support),
            lit(40 * inverse_support),
        )

    partial_top_k = (
        clean(log, rules)
        .withColumn("splits", floor(spark_partition_id() / SPLITS_PER_SKETCH))
        .groupBy("splits")
        .agg(
            count("*").alias("rows"),
            *(approx_top_k(name).alias(name) for name in columns),
        )
    )
    partial_top_k = materialize(
        partial_top_k, "frequent-values", total=zeroifnull(F.sum("rows"))
    )
    return (
        partial_top_k.frame.unpivot([], columns, "column_name", "leaders")
        .select("column_name", inline("leaders"))
        .dropna(subset=["item"])
        .groupBy("column_name", col("item").alias("id"))
        .agg(F.sum("count").alias("rows_estimate"))
        .filter(
            col("rows_estimate")
            >= 0.75 * partial_top_k.measured["total"] / inverse_support
        )
    )
