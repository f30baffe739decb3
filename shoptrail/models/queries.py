"""Run the models on a data directory, holding out the log's last week and the latest verdicts."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import bots, customers, forecast, recommendations, timeout
from shoptrail.sources import tables
from shoptrail.sources.scratch import new_scratch_path

# Start of the holdout week, as a date and as epoch seconds (midnight UTC+8).
HOLDOUT_DAY = datetime.date(2017, 11, 27)
HOLDOUT_START = 1511712000

# Verdicts from 2017-12-14 (UTC+8) onward are held out.
VERDICT_HOLDOUT_START = 1513180800


def learn_session_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session timeout from the log's inter-event gaps."""
    return timeout.learn_session_timeout(tables.behavior_log(spark, data_dir))


def bot_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on manual review verdicts and predict each user's bot probability."""
    log = tables.behavior_log(spark, data_dir)
    reviews = tables.account_reviews(spark, data_dir)
    path = model_dir or new_scratch_path(spark, "bot-model")
    return bots.train_and_score_users(log, reviews, VERDICT_HOLDOUT_START, path)


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by the anomaly score of their timing and behavior features."""
    return bots.anomaly_scores(tables.behavior_log(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's purchase probability for the holdout week."""
    return customers.purchase_propensity(
        tables.behavior_log(spark, data_dir), HOLDOUT_START
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments."""
    return customers.user_segments(tables.behavior_log(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user for the holdout week."""
    return recommendations.recommend_items(
        tables.behavior_log(spark, data_dir), HOLDOUT_START
    )


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily visitors per category for the holdout week."""
    return forecast.category_traffic(tables.behavior_log(spark, data_dir), HOLDOUT_DAY)
