"""Detect distribution drift between a delivery and the log, even when all rows pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    nvl2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import local_hour
from shoptrail.functions.events import behavior_rank, is_valid
from shoptrail.operators.cleaning import clean
from shoptrail.operators.joins import join_lookup
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize


def delivery_drift(
    log: DataFrame, feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each delivery's behavior, category and hour distributions with the log's.

    ``distance`` is the total variation distance (0 to 1), or null if either side has no valid rows.
    ``unseen_rows`` counts rows whose value does not appear in the log. A null category is treated
    as a distinct value.
    """
    dimensions = {
        "behavior_type": behavior_rank(rules),
        "category_id": col("category_id"),
        "hour_of_day": local_hour(col("timestamp"), rules),
    }
    buckets = [
        struct(lit(name).alias("dimension"), value.cast("bigint").alias("value"))
        for name, value in dimensions.items()
    ]
    bucket = explode(array(*buckets)).alias("cell")
    baseline = (
        clean(log, rules).select(bucket).groupBy("cell").agg(count("*").alias("in_log"))
    )
    baseline = materialize(baseline, "log-mix", log_rows=F.sum("in_log") / len(buckets))
    delivery_counts = (
        feed.select("delivery_no", is_valid(rules).alias("valid"), bucket)
        .groupBy("delivery_no", "cell")
        .agg(count_if("valid").alias("rows"))
    )
    delivery_counts = materialize(delivery_counts, "delivered-mix").frame
    valid_count = (F.sum("rows") / len(buckets)).cast("bigint").alias("valid_rows")
    delivery_totals = materialize(
        delivery_counts.groupBy("delivery_no").agg(valid_count), "delivered-rows"
    )

    # Both distributions sum to 1, so the positive differences sum to half the L1 distance.
    baseline_share = zeroifnull("in_log") / lit(baseline.measured["log_rows"])
    share_diff = try_divide("rows", "valid_rows") - baseline_share
    return (
        join_lookup(
            join_lookup(delivery_counts, delivery_totals, ["delivery_no"]),
            baseline,
            ["cell"],
            "left",
            4,
        )
        .groupBy("delivery_no", "cell.dimension", "valid_rows")
        .agg(
            F.sum(nvl2("in_log", lit(0), "rows")).alias("unseen_rows"),
            F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)).alias("distance"),
        )
    )
