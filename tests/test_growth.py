"""Scalability tests for shuffle volume, rows per task and consistent results across settings."""

import numpy as np
import pyarrow as pa

from shoptrail.incremental.bot_purge import BotFreeEvents
from shoptrail.incremental.daily_traffic import DailyTraffic
from shoptrail.incremental.events import MergedEvents
from shoptrail.incremental.sessions import MergedSessions
from shoptrail.mining import baskets
from shoptrail.operators.joins import BROADCAST_CONFIG_KEY, HOT_KEY_ROWS_CONFIG_KEY
from shoptrail.plans.differences import differences
from shoptrail.reports.bots import threshold_sweep
from shoptrail.reports.sessions import gap_sweep
from shoptrail.runtime import TASK_ROWS_SETTING
from shoptrail.schemas import SESSIONIZED_EVENTS
from shoptrail.sources.scratch import materialize
from tests.datasets import T, every
from tests.support import (
    assert_rows_equal,
    frame,
    setting,
    shuffled_rows,
    collect_shuffles,
)

# Twenty users view fifty items on each of three days.
LOG = [
    (user, item, 1, "pv", T + 86400 * day + item)
    for user in range(1, 21)
    for day in range(3)
    for item in range(50)
]


def apply_large_delivery(spark, job) -> list[tuple]:
    """Load ``LOG``, then apply a delivery that is too large to broadcast.

    Asserts that the load takes one large shuffle and the delivery takes none. The delivery has
    twenty duplicates; returns its other events: three late-arriving and sixty on a new day.
    """
    new_events = [(1, None, 1, "pv", T + 86400 * day) for day in range(3)]
    new_events += [(2, item, 1, "pv", T + 86400 * 3) for item in range(60)]
    with (
        setting(spark, BROADCAST_CONFIG_KEY, 50),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        for delivery_id, rows in enumerate([LOG, LOG[:20] + new_events]):
            with shuffled_rows() as shuffle_sizes:
                job.apply(delivery_id, frame(spark, rows))
            assert sum(size > len(LOG) / 2 for size in shuffle_sizes) == (
                1 if delivery_id == 0 else 0
            )
        assert sum(shuffle.rows for shuffle in collect_shuffles(job.read())) < 100
    return new_events


def test_large_upsert_does_not_shuffle_existing_partitions(spark, tmp_path):
    job = MergedEvents(spark, str(tmp_path))
    new_events = apply_large_delivery(spark, job)
    expected = [(*row, 0, int(index < 20)) for index, row in enumerate(LOG)]
    with setting(spark, BROADCAST_CONFIG_KEY, 50):
        assert_rows_equal(job.read(), expected + [(*row, 1, 1) for row in new_events])


def assert_bounded_tasks(spark, job, expected) -> None:
    """Assert that mean rows per shuffle partition are bounded and hot keys don't affect results."""
    with setting(spark, TASK_ROWS_SETTING, 300):
        assert (
            max(
                shuffle.rows / shuffle.partitions for shuffle in collect_shuffles(job())
            )
            <= 300
        )
        assert_rows_equal(job(), expected)
    with setting(spark, HOT_KEY_ROWS_CONFIG_KEY, 5):
        assert_rows_equal(job(), expected)


def test_gap_sweep_scales_partitions_with_row_count(spark):
    events_df = frame(
        spark,
        LOG + LOG[:70] + [(21, None, 1, "pv", T + offset) for offset in (0, 0, 400)],
    )
    expected = [
        (300, 62, 2, 3002 / 62, 2940 / 62, 49),
        (900, 61, 0, 3002 / 61, 3340 / 61, 400),
    ]
    assert_bounded_tasks(spark, lambda: gap_sweep(events_df, (300, 900)), expected)


def test_large_purge_and_erasure_do_not_shuffle_existing_partitions(spark, tmp_path):
    job = BotFreeEvents(spark, str(tmp_path))
    new_events = apply_large_delivery(spark, job)
    job.apply(2, frame(spark, every(1800, 18, user=3)))
    with shuffled_rows() as shuffle_sizes:
        assert job.erase_purged() == []
    assert not shuffle_sizes
    assert_rows_equal(job.read(), [row for row in LOG + new_events if row[0] != 3])


def test_large_backfill_does_not_shuffle_existing_partitions(spark, tmp_path):
    job = DailyTraffic(spark, str(tmp_path))
    apply_large_delivery(spark, job)
    assert_rows_equal(
        job.read().drop("event_date"), [("pv", 1001, 20, 1)] * 3 + [("pv", 60, 1, 1)]
    )


def test_table_diff_scales_partitions_with_row_count(spark):
    rows = [(*row, 1, False, "1") for row in LOG[:1000]]
    null_key_rows = [
        (None, None, category, None, None, 1, False, "1") for category in range(9)
    ]
    v1_df = frame(spark, rows + null_key_rows, SESSIONIZED_EVENTS)
    v2_df = frame(spark, rows[1:] + null_key_rows[1:], SESSIONIZED_EVENTS)
    expected = [(1, 0, "pv", T, "missing", 1, 0, None)]
    expected.append((None, None, None, None, "changed", 9, 8, "category_id"))
    assert_bounded_tasks(spark, lambda: differences(v1_df, v2_df), expected)


def test_large_session_merge_does_not_shuffle_existing_partitions(spark, tmp_path):
    job = MergedSessions(spark, str(tmp_path))
    apply_large_delivery(spark, job)
    expected = [(51, 1)] * 3 + [(50, 1)] * 57 + [(60, 0)]
    assert_rows_equal(job.read().select("behavior_num", "log_sessions"), expected)


def test_co_views_are_counted_without_shuffling_pairs(spark):
    events_df = frame(
        spark, [(user, 100 * user + item, *rest) for user, item, *rest in LOG[:-50]]
    )
    expected = [
        (100 * user + item, rank, 100 * user + other, 3 if user < 20 else 2)
        for user in range(1, 21)
        for item in range(50)
        for rank, other in enumerate(
            [other for other in range(6) if other != item][:5], 1
        )
    ]
    with shuffled_rows() as shuffle_sizes:
        assert_rows_equal(
            materialize(baskets.co_viewed_items(events_df), "found").frame, expected
        )
    assert max(shuffle_sizes) <= len(expected)
    # At this threshold, all users and items are hot keys except the last user and their items.
    with setting(spark, HOT_KEY_ROWS_CONFIG_KEY, 120):
        assert_rows_equal(baskets.co_viewed_items(events_df), expected)


def test_threshold_sweep_scales_partitions_with_row_count(spark):
    events_df = frame(spark, LOG + every(1800, 18, user=21) * 2)
    expected = [(900, 28800, 10, 0, 0, 0), (1800, 28800, 10, 1, 1, 18)]
    assert_bounded_tasks(
        spark, lambda: threshold_sweep(events_df, (900, 1800), [28800], [10]), expected
    )
