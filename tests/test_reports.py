"""Test reports on small inputs with hand-computed expected results."""

import datetime
import logging

from shoptrail import schemas
from shoptrail.functions.clock import DAY, HOUR, WEEK
from shoptrail.reports import bots, drift, items, quality, runs, sessions, users
from tests.datasets import T, make_record_body
from tests.support import assert_rows_equal, frame, collect_rows

SLOW_RUN_BODY = make_record_body([12.74, 68.08, 44.49, 44.03, 14.10, 203.81])
FAST_RUN_BODY = make_record_body([10.89, 63.35, 45.71, 27.62, 6.90, 157.86])


def test_comparison_uses_latest_parsable_runs_and_reports_skipped(
    spark, tmp_path, caplog
):
    # Synthetic records; runs 4 and 6 are deliberately truncated.
    records = [
        (1, 1, "v1", 100, SLOW_RUN_BODY),
        (2, 1, "v2", 200, SLOW_RUN_BODY),
        (3, 1, "v2", 200, FAST_RUN_BODY),
        (4, 1, "v2", 300, FAST_RUN_BODY[:50]),
        (5, 2, "v1", 100, SLOW_RUN_BODY),
        (6, 3, "v2", 100, ""),
    ]
    with caplog.at_level(logging.WARNING):
        result_df = runs.save_comparison(
            frame(spark, records, schemas.RUN_RECORDS), str(tmp_path)
        )

    assert {row.metric: row.change_pct for row in result_df.collect()} == {
        "extract_seconds": -14.5,
        "dedup_seconds": -6.9,
        "session_seconds": 2.7,
        "abnormal_seconds": -37.3,
        "load_seconds": -51.1,
        "total_seconds": -22.5,
        "final_row_count": 0.0,
        "file_size_mb": 0.0,
    }
    incomparable_df = spark.read.json(str(tmp_path / "incomparable_logs"))
    assert collect_rows(incomparable_df.select("log_id", "has_v1", "has_v2")) == [
        (2, True, False),
        (3, False, False),
    ]
    assert "skipped 2 of 6 run records" in caplog.text


def test_empty_hour_is_flagged_as_drop_only_within_log_range(spark):
    hour = T - T % HOUR
    users_by_day = [40, 44, 42, 0, 50, 90]
    rows = [
        (user, 1, 1, "pv", hour + day * DAY)
        for day, count in enumerate(users_by_day)
        for user in range(1, count + 1)
    ]
    rows.append((1, 1, 1, "pv", hour + 9 * DAY))
    assert collect_rows(quality.unusual_hours(frame(spark, rows * 2))) == [
        (hour + 3 * DAY, 0, 42.0, "drop"),
        (hour + 5 * DAY, 90, 42.0, "surge"),
        (hour + 9 * DAY, 1, None, "outside_log"),
    ]


def test_recent_carts_do_not_count_as_abandoned(spark):
    cart_ts_by_user = {1: T, 2: T, 3: T, 4: T + DAY, 5: T + 2 * DAY - 1}
    rows = [(user, 1, 1, "cart", ts) for user, ts in cart_ts_by_user.items()]
    rows += [
        (1, 1, 1, "buy", T + 5),
        (2, 1, 1, "buy", T + DAY),
        (4, 1, 1, "buy", T + 2 * DAY),
    ]
    curve_df = items.cart_conversion_curve(frame(spark, rows), until=T + 2 * DAY)
    assert_rows_equal(curve_df, [(1, 4, 1, 25.0, 1), (2, 2, 1, 62.5, 1)])


def test_conversion_curve_includes_every_day_regardless_of_log_start(spark):
    rows = [(user, 1, 1, "cart", 0) for user in range(1, 11)] + [
        (1, 1, 1, "buy", DAY + 5)
    ]
    rows += [(user, 1, 1, "pv", 3 * DAY) for user in range(1, 11)] + [
        (2, 2, 1, "cart", -50 * DAY)
    ]
    for start_ts in (T, T + 4 * WEEK):
        curve_df = items.cart_conversion_curve(
            frame(spark, [(*r[:4], r[4] + start_ts) for r in rows])
        )
        assert_rows_equal(
            curve_df, [(1, 10, 0, 0.0, 1), (2, 10, 1, 10.0, 1), (3, 9, 0, 10.0, 1)]
        )


def test_weekly_growth_counts_churn_in_empty_week_but_not_after_log_end(spark):
    rows = [(user, 1, 1, "pv", T) for user in range(1, 11)]
    rows += [(user, 1, 1, "pv", T + 2 * WEEK) for user in (1, 2, 11)]
    rows.append((1, 1, 1, "pv", T + 3 * WEEK))
    assert collect_rows(users.weekly_growth(frame(spark, rows))) == [
        (datetime.date(2017, 11, 20), 2, 10, 10, 0, 0, 0),
        (datetime.date(2017, 11, 27), 7, 0, 0, 0, 0, 10),
        (datetime.date(2017, 12, 4), 6, 3, 1, 0, 2, 0),
        (datetime.date(2017, 12, 11), 0, 1, 0, 1, 0, None),
    ]


# User 1 views, carts and buys within 70 seconds and returns two days later; user 2 bounces.
TWO_SHOPPERS = [
    (1, 5, 7, "pv", T),
    (1, 5, 8, "cart", T + 59),
    (1, 5, 8, "buy", T + 70),
    (2, 6, 7, "pv", T + 70),
    (1, 6, 9, "buy", T + 2 * DAY),
]


def test_sessions_are_attributed_to_landing_category(spark):
    result_df = sessions.landing_categories(frame(spark, TWO_SHOPPERS))
    assert_rows_equal(result_df, [(7, 2, 2.0, 50.0, 50.0), (9, 1, 1.0, 100.0, 100.0)])


def test_concurrent_sessions_treats_session_end_as_inclusive(spark):
    hour = T - T % HOUR
    result_df = sessions.concurrent_sessions(frame(spark, TWO_SHOPPERS))
    assert_rows_equal(result_df, [(hour, 2, 2), (hour + 2 * DAY, 1, 1)])


def test_burst_rates_breaks_peak_ties_by_earliest_minute(spark):
    result_df = bots.burst_rates(frame(spark, TWO_SHOPPERS))
    assert_rows_equal(result_df, [(1, 2, T + 59, 3), (2, 1, T + 70, 1)])


def test_purchase_attribution_uses_only_buyer_touchpoints(spark):
    assert collect_rows(items.purchase_attribution(frame(spark, TWO_SHOPPERS))) == [
        (1, 5, T + 70, 2, T, T + 59, "cart", True),
        (1, 6, T + 2 * DAY, 0, None, None, None, None),
    ]


def test_weekly_active_users_carry_over_days_without_events(spark):
    actual = collect_rows(users.rolling_active_users(frame(spark, TWO_SHOPPERS)))
    assert [row[1:] for row in actual] == [(2, 2, 2, 2), (0, 2, 2, 0), (1, 2, 2, 0)]


def test_drift_is_measured_on_valid_rows_only(spark):
    messages = [(1, 1, T, 3, 1, None, "pv", T), (2, 1, T, 3, 1, 7, "pv", T)]
    feed_df = frame(spark, [*messages, (3, 2, T, 0, 1, 7, "pv", T)], schemas.FEED)
    expected = [(1, "behavior_type", 2, 0, 0.6), (1, "category_id", 2, 1, 0.6)]
    expected.append((1, "hour_of_day", 2, 0, 0.0))
    expected += [(2, row[1], 0, 0, None) for row in expected]
    assert_rows_equal(
        drift.delivery_drift(frame(spark, TWO_SHOPPERS), feed_df), expected
    )
