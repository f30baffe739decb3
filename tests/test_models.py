"""Tests for model quality on holdout data and for data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from shoptrail import schemas
from shoptrail.models import bots, customers, forecast, queries, timeout
from shoptrail.models.habits import BEHAVIOR_FEATURES
from shoptrail.models.queries import HOLDOUT_DAY, HOLDOUT_START, VERDICT_HOLDOUT_START
from shoptrail.models.recommendations import recommend_items
from shoptrail.sources import tables
from shoptrail.sources.scratch import materialize
from tests.datasets import BOUNDARY_LOG, T, every
from tests.support import assert_rows_equal, frame, collect_rows, sql_rows

LATEST_VERDICTS_SQL = """
    SELECT user_id, last(is_bot ORDER BY reviewed_ts, review_id), max(reviewed_ts)
    FROM account_reviews SEMI JOIN valid_rows USING (user_id)
    WHERE is_bot IS NOT NULL GROUP BY ALL"""


def auc(labels, scores) -> float:
    labels = np.array(list(labels), bool)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def log(spark, shop_dir):
    return tables.behavior_log(spark, shop_dir)


@pytest.fixture(scope="module")
def past(log):
    return log.where(col("timestamp") < HOLDOUT_START)


def test_bot_classifier_generalizes_without_label_leakage(
    spark, shop_dir, log, tmp_path
):
    reviews_df = tables.account_reviews(spark, shop_dir)
    scored_df = bots.train_and_score_users(
        log, reviews_df, VERDICT_HOLDOUT_START, str(tmp_path)
    )
    rows = collect_rows(scored_df)
    assert [row[:3] for row in rows if row[2] != "unlabeled"] == [
        (user, label, "train" if reviewed_ts < VERDICT_HOLDOUT_START else "test")
        for user, label, reviewed_ts in sql_rows(shop_dir, LATEST_VERDICTS_SQL)
    ]
    _, labels, _, scores = zip(*(row for row in rows if row[2] == "test"))
    assert auc(labels, scores) > 0.9
    saved_metrics = spark.read.json(str(tmp_path / "quality")).first()
    assert saved_metrics.auc == pytest.approx(auc(labels, scores))
    assert (
        PipelineModel.load(str(tmp_path / "model")).stages[0].getInputCols()
        == BEHAVIOR_FEATURES
    )

    is_holdout = col("reviewed_ts") >= VERDICT_HOLDOUT_START
    flipped_df = reviews_df.withColumn("is_bot", col("is_bot") != is_holdout)
    rescored_df = bots.train_and_score_users(
        log, flipped_df, VERDICT_HOLDOUT_START, str(tmp_path)
    )
    assert_rows_equal(
        rescored_df.select("user_id", "score"), [(row[0], row[3]) for row in rows]
    )


def test_bot_classifier_scores_all_users_with_single_class_labels(spark, tmp_path):
    reviews_df = frame(
        spark, [(1, 1, 0, False), (2, 2, 0, False)], schemas.ACCOUNT_REVIEWS
    )
    rows = collect_rows(
        bots.train_and_score_users(
            frame(spark, BOUNDARY_LOG), reviews_df, 1, str(tmp_path)
        )
    )
    assert len(rows) == 7 and all(0 <= row[3] <= 1 for row in rows)


def test_anomaly_scores_detect_bots_without_labels(spark, shop_dir):
    rows = (
        queries.user_anomaly_scores(spark, shop_dir).orderBy("anomaly_rank").collect()
    )
    scores = {row.user_id: row.anomaly_score for row in rows}
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert rows[0].main_reason in BEHAVIOR_FEATURES
    users, labels, _ = zip(*sql_rows(shop_dir, LATEST_VERDICTS_SQL))
    assert auc(labels, map(scores.get, users)) > 0.85


def test_propensity_beats_purchase_count_baseline_without_leakage(
    spark, shop_dir, past
):
    rows = collect_rows(queries.purchase_propensity(spark, shop_dir))
    baseline_rows = sql_rows(
        shop_dir,
        f"""SELECT user_id,
                bool_or(behavior_type = 'buy' AND timestamp - {HOLDOUT_START} BETWEEN 0 AND 604799),
                count(*) FILTER (behavior_type = 'buy' AND timestamp < {HOLDOUT_START})
            FROM valid_rows GROUP BY ALL HAVING min(timestamp) < {HOLDOUT_START}""",
    )
    assert [row[:2] for row in rows] == [row[:2] for row in baseline_rows]
    users, labels, scores = zip(*rows)
    assert auc(labels, scores) > auc(labels, (row[2] for row in baseline_rows))
    assert abs(np.mean(scores) - np.mean(labels)) < 0.1
    without_holdout_df = customers.purchase_propensity(past, HOLDOUT_START)
    assert_rows_equal(without_holdout_df.drop("bought"), zip(users, scores))


def test_segments_are_compact_and_ordered_by_activity(spark, shop_dir):
    table = np.array(collect_rows(queries.user_segments(spark, shop_dir)))
    features = np.log1p(table[:, 1:5])
    segments = table[:, 5] - 1
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= total_sum_of_squares / 2
    assert list(np.argsort(centroids.sum(axis=1))) == [0, 1, 2, 3]


def test_identical_users_share_one_segment(spark):
    events_df = frame(spark, every(1, 3, user=1) + every(1, 3, user=2))
    assert collect_rows(customers.user_segments(events_df)) == [
        (1, 3, 0, 0, 0, 1),
        (2, 3, 0, 0, 0, 1),
    ]


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, shop_dir):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(set)
    interactions_sql = (
        "SELECT user_id, item_id, timestamp FROM valid_rows WHERE item_id IS NOT NULL"
    )
    for user, item, ts in sql_rows(shop_dir, interactions_sql):
        (train_items if ts < HOLDOUT_START else holdout_items)[user].add(item)
    for user, _, item in collect_rows(queries.recommend_items(spark, shop_dir)):
        recommendations[user].add(item)

    users_per_item = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    hits = baseline_hits = 0
    for user, seen in train_items.items():
        assert len(recommendations[user]) == 10 and not recommendations[user] & seen
        assert recommendations[user] <= users_per_item.keys()
        unseen = [item for item in popular_items[: len(seen) + 10] if item not in seen]
        hits += bool(recommendations[user] & holdout_items[user])
        baseline_hits += bool(holdout_items[user].intersection(unseen[:10]))
    assert hits > baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_returns_fewer_recommendations_only_when_catalog_is_exhausted(spark):
    rows = [(user, item, None, "pv", T) for user in (1, 2) for item in range(100)]
    rows += [(2, item, 7, "pv", T) for item in (100, 101)] + [(3, 5, None, "pv", T)]
    rows += [(3, None, 7, "pv", T), (3, 999, 7, "pv", T + 1)]
    expected = [(1, 1, 100), (1, 2, 101)]
    expected += [
        (3, rank, item) for rank, item in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 1)
    ]
    assert_rows_equal(recommend_items(frame(spark, rows), cutoff=T + 1), expected)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, shop_dir, past):
    forecast_df = queries.category_traffic_forecast(spark, shop_dir)
    daily_sql = "SELECT category_id, event_date, count(DISTINCT user_id) FROM dated_rows GROUP BY ALL"
    daily_users = Counter(
        {(c, day.toordinal()): n for c, day, n in sql_rows(shop_dir, daily_sql)}
    )
    error = naive_error = 0
    for category, day, actual, predicted in collect_rows(forecast_df):
        assert actual == daily_users[category, day.toordinal()] and predicted >= 0
        error += abs(actual - predicted)
        naive_error += abs(actual - daily_users[category, day.toordinal() - 7])
    assert error < 0.9 * naive_error
    without_holdout_df = forecast.category_traffic(past, HOLDOUT_DAY)
    assert_rows_equal(
        without_holdout_df.drop("actual_users"),
        collect_rows(forecast_df.drop("actual_users")),
    )


def test_timeout_fit_recovers_synthetic_mixture_parameters(spark):
    rng = random.Random(0)
    rows = every(1800, 99, user=999)
    for user in range(1, 201):
        ts = 1490000000
        for _ in range(51):
            ts += round(
                rng.lognormvariate(*((4, 1) if rng.random() < 0.75 else (10, 1)))
            )
            rows += [(user, item, 1, "pv", ts) for item in (1, None)]
    [fit] = timeout.learn_session_timeout(frame(spark, rows)).collect()
    assert fit.gaps == 200 * 50
    assert fit[1:6] == pytest.approx((0.75, 4, 1, 10, 1), abs=0.05)
    assert math.log(fit.timeout_seconds) == pytest.approx(7 + math.log(3) / 6, abs=0.1)


def test_timeout_fit_is_em_fixed_point_on_unbinned_gaps(spark, awkward_dir):
    [fit] = queries.learn_session_timeout(spark, awkward_dir).collect()
    x = np.log(
        np.ravel(
            sql_rows(awkward_dir, "SELECT timediff FROM bot_free WHERE timediff > 0")
        )
    )
    components = np.array([fit[1:4], (1 - fit.short_weight, *fit[4:6])])
    densities = np.array(
        [w / sd * np.exp(-(((x - mean) / sd) ** 2) / 2) for w, mean, sd in components]
    )
    assert fit.gaps == len(x)
    for responsibilities, component in zip(
        densities / densities.sum(axis=0), components
    ):
        mean = np.average(x, weights=responsibilities)
        stddev = np.average((x - mean) ** 2, weights=responsibilities) ** 0.5
        assert (responsibilities.mean(), mean, stddev) == pytest.approx(
            tuple(component), abs=0.002
        )


def test_timeout_is_not_fitted_with_too_few_distinct_gaps(spark):
    actual_df = timeout.learn_session_timeout(frame(spark, every(60, 50, user=1)))
    assert collect_rows(actual_df) == [(49, *[None] * 6)]


def test_recommends_next_ranked_item_when_top_category_items_are_seen(spark):
    rows = [(2, item, 1, "pv", T) for item in range(1, 23)]
    rows += [(1, item, 1, "pv", T) for item in range(1, 21)]
    rows += [(user, 99, 2, "pv", T) for user in range(3, 9)]
    # User 9 has viewed six categories, and only the last contains an unseen item.
    rows += [(9, 100 + category, category, "pv", T) for category in range(11, 17)]
    rows.append((10, 200, 16, "pv", T))
    actual_df = recommend_items(frame(spark, rows), cutoff=T + 1)
    assert_rows_equal(
        actual_df.where("user_id IN (1, 9) AND item_rank = 1"),
        [(1, 1, 21), (9, 1, 200)],
    )
