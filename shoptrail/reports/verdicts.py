"""Evaluation of the bot detection rule against manual account reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shoptrail.functions.metrics import percentage
from shoptrail.operators.bots import flagged_users
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.grids import fill_grid
from shoptrail.rules import DEFAULT_RULES, Rules


def rule_accuracy(
    log: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a confusion matrix of user and event counts by latest non-null verdict and bot flag.

    Flagged humans (false positives) are dropped from the final table; unflagged bots (false
    negatives) remain in it. ``share_pct`` is a row's share of the users with the same verdict.
    The result always has six rows.
    """
    events = clean(log, rules)
    is_bot = F.max(struct("reviewed_ts", "review_id", "is_bot"))["is_bot"]
    verdicts = (
        reviews.dropna(subset=["is_bot"])
        .groupBy("user_id")
        .agg(when(is_bot, "bot").otherwise("human").alias("verdict"))
    )
    totals = (
        distinct_events(events)
        .groupBy("user_id")
        .count()
        .join(verdicts, "user_id", "left")
        .join(flagged_users(events, rules), "user_id", "left")
        .fillna({"verdict": "unlabeled"})
        .groupBy("verdict", col("abnormal_sessions").isNotNull().alias("flagged"))
        .agg(count("*").alias("users"), F.sum("count").alias("events"))
    )
    grid = fill_grid(
        totals, verdict=["bot", "human", "unlabeled"], flagged=[True, False]
    ).fillna(0)
    users_per_verdict = F.sum("users").over(Window.partitionBy("verdict"))
    return grid.withColumn("share_pct", percentage(col("users"), users_per_verdict))
