"""Test streaming jobs across micro-batches, restarts and crashes between output and commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import schemas
from shoptrail.rules import Rules
from shoptrail.streaming import queries
from shoptrail.streaming.conversions import CartConversions, StreamingFunnel
from shoptrail.streaming.feed import read_feed, deduplicate_locally
from shoptrail.streaming.ingest import CsvExtract, FeedDedup
from shoptrail.streaming.sessions import AbnormalAlerts, StreamingSessions
from shoptrail.streaming.traffic import TrafficWindows, TrendingItems
from tests.datasets import every
from tests.support import arrow_table, frame, sort_rows, collect_rows, sql_rows

# Epoch seconds aligned to an hour boundary.
HOUR_START_TS = 1511600400


def delete_last_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash after the output was written."""
    for commits_dir in Path(job.path).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that writes events, resumes a job, simulates a crash and returns its rows."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Disable trailing no-data micro-batches so that the replayed batch is one with output.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)

    def write_and_run(job, events, arrived_ts=None):
        delivery_id = len(list(input_dir.iterdir())) + 1
        numbered_events = enumerate(events, delivery_id * 1000)
        rows = [
            (message_id, delivery_id, arrived_ts or row[4], *row)
            for message_id, row in numbered_events
        ]
        pq.write_table(
            arrow_table(rows, schemas.FEED), input_dir / f"{delivery_id}.parquet"
        )
        output_rows = collect_rows(job.run(read_feed(spark, str(input_dir))))
        delete_last_commit(job)
        return output_rows

    yield write_and_run
    spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_dedup_handles_early_and_late_arrival_boundaries(spark, folder, deliver):
    job = FeedDedup(spark, folder)
    earliest = (1, None, 1, "pv", HOUR_START_TS + 3600)
    latest = (1, None, 1, "pv", HOUR_START_TS - 3600)
    too_early = (1, 1, 1, "pv", HOUR_START_TS + 3601)
    too_late = (1, 1, 1, "pv", HOUR_START_TS - 3601)
    invalid = (0, 1, 1, "pv", HOUR_START_TS)
    assert deliver(
        job, [earliest, earliest, too_early, invalid], arrived_ts=HOUR_START_TS
    ) == [earliest]
    assert deliver(job, [earliest], arrived_ts=HOUR_START_TS) == [earliest]
    assert deliver(job, [latest, too_late], arrived_ts=HOUR_START_TS) == [
        latest,
        earliest,
    ]
    assert collect_rows(job.read_set_aside().select(schemas.EVENT_COLUMNS)) == [
        too_late,
        too_early,
    ]


def test_replay_dedup_emits_each_on_time_event_with_one_of_its_categories(
    spark, awkward_dir
):
    result_df = queries.stream_dedup(spark, awkward_dir)
    on_time_events = sql_rows(awkward_dir, "SELECT * FROM timely_events")
    assert collect_rows(result_df.drop("category_id")) == on_time_events
    columns = ", ".join(result_df.columns)
    messages_sql = f"SELECT {columns} FROM valid_messages WHERE abs(arrived_ts - timestamp) <= 3600"
    assert set(collect_rows(result_df)) <= set(sql_rows(awkward_dir, messages_sql))


def test_late_event_merges_two_stored_sessions(spark, folder, deliver):
    job = StreamingSessions(spark, folder)
    events = every(1800, 3, user=1, start=HOUR_START_TS)
    assert deliver(job, [events[0], events[2]]) == [
        (1, HOUR_START_TS, HOUR_START_TS, 1),
        (1, HOUR_START_TS + 3600, HOUR_START_TS + 3600, 1),
    ]
    assert deliver(job, events, arrived_ts=HOUR_START_TS + 3600) == [
        (1, HOUR_START_TS, HOUR_START_TS + 3600, 3)
    ]


def test_funnel_counts_each_user_once_regardless_of_lateness(spark, folder, deliver):
    job = StreamingFunnel(spark, folder)
    assert [row[2] for row in deliver(job, every(1, 5, user=1))] == [1, 0, 0]
    late_events = [
        (1, 1, 1, "pv", HOUR_START_TS),
        (2, 1, 1, "pv", HOUR_START_TS),
        (2, 1, 1, "cart", HOUR_START_TS),
        (2, 1, 1, "fav", HOUR_START_TS),
    ]
    assert deliver(job, late_events, arrived_ts=HOUR_START_TS + 999999) == [
        (1, "view", 2, 100.0),
        (2, "fav_or_cart", 1, 50.0),
        (3, "buy", 0, 0.0),
    ]


def test_alert_is_raised_immediately_and_corrected_by_late_events(
    spark, folder, deliver
):
    job = AbnormalAlerts(spark, folder)
    events = every(1800, 20, user=1, start=HOUR_START_TS)
    assert deliver(job, [events[0], *events[2:19]]) == []
    assert deliver(job, [events[19]]) == [
        (1, "pv", HOUR_START_TS + 3600, HOUR_START_TS + 19 * 1800)
    ]
    assert deliver(job, [events[1]], arrived_ts=HOUR_START_TS + 999999) == [
        (1, "pv", HOUR_START_TS, HOUR_START_TS + 17 * 1800)
    ]


def test_alerted_session_is_rescanned_only_when_event_moves_alert_earlier(
    spark, folder, deliver
):
    job = AbnormalAlerts(spark, folder)
    events = every(1800, 40, user=1, start=HOUR_START_TS)
    scan_flags = []
    original_crossings = job._crossings

    def spy_crossings(slots):
        scan_flags.append(slots.rows > 0)
        return original_crossings(slots)

    job._crossings = spy_crossings
    for batch in (
        events[:20],
        events[20:30],
        [*events[30:], (1, 2, 1, "pv", HOUR_START_TS + 5)],
    ):
        assert deliver(job, batch) == [
            (1, "pv", HOUR_START_TS, HOUR_START_TS + 17 * 1800)
        ]
    assert deliver(job, [(1, 2, 1, "pv", HOUR_START_TS + 28801)]) == [
        (1, "pv", HOUR_START_TS, HOUR_START_TS + 28801)
    ]
    assert scan_flags == [True, False, False, True]


def test_scanned_event_count_is_bounded_for_continuously_active_crawler(spark, folder):
    job = AbnormalAlerts(spark, folder)
    scanned_counts = []
    original_crossings = job._crossings

    def spy_crossings(slots):
        min_ts = slots.measured["earliest"]
        max_ts = slots.measured["latest"]
        stored_df = job.events.read()
        scanned_counts.append(
            stored_df.filter(stored_df["timestamp"].between(min_ts, max_ts)).count()
        )
        return original_crossings(slots)

    job._crossings = spy_crossings
    for batch_id in range(10):
        events = every(1800, 20, user=1, start=HOUR_START_TS + batch_id * 20 * 1800)
        job._update(frame(spark, events).select(schemas.EVENT_KEY), batch_id)
    assert collect_rows(job.read()) == [
        (1, "pv", HOUR_START_TS, HOUR_START_TS + 17 * 1800)
    ]
    assert 0 < scanned_counts[0] <= 20 and scanned_counts[1:] == [0] * 9


def test_local_dedup_reduces_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS item_id"
    )
    actual = collect_rows(deduplicate_locally(duplicates_df))
    assert set(actual) == {(None,), (1,)} and len(actual) < 50


def test_alert_requires_minimum_distinct_events(spark, folder, deliver):
    job = AbnormalAlerts(spark, folder, Rules(gap=7200))
    events = (
        every(7200, 9, user=1, start=HOUR_START_TS) * 2
        + every(7200, 11, user=2, start=HOUR_START_TS) * 2
    )
    assert deliver(job, events) == [(2, "pv", HOUR_START_TS, HOUR_START_TS + 9 * 7200)]


def test_traffic_windows_count_returning_user_once(spark, folder, deliver):
    job = TrafficWindows(spark, folder)
    first_event = (1, None, 1, "pv", HOUR_START_TS)
    deliver(job, [first_event])
    new_events = [
        (1, 2, 1, "pv", HOUR_START_TS + 900),
        (2, 2, 1, "pv", HOUR_START_TS + 900),
    ]
    actual = deliver(job, [first_event, *new_events], arrived_ts=HOUR_START_TS + 900)
    shared_windows = [(HOUR_START_TS - offset, "pv", 3, 2) for offset in (0, 900, 1800)]
    assert actual == sort_rows(
        [
            (HOUR_START_TS - 2700, "pv", 1, 1),
            *shared_windows,
            (HOUR_START_TS + 900, "pv", 2, 2),
        ]
    )


def test_cart_conversions_match_purchase_arriving_before_cart_events(
    spark, folder, deliver
):
    job = CartConversions(spark, folder)
    purchases = [(1, 5, 1, "buy", HOUR_START_TS), (1, None, 1, "buy", HOUR_START_TS)]
    assert deliver(job, purchases) == []
    carts = [
        (1, item, 1, "cart", HOUR_START_TS - offset)
        for item in (5, None)
        for offset in (-1, 0, 1800, 1801)
    ]
    actual = deliver(job, carts + purchases, arrived_ts=HOUR_START_TS + 9)
    assert actual == [
        (1, 5, HOUR_START_TS - 1800, HOUR_START_TS, 1800),
        (1, 5, HOUR_START_TS, HOUR_START_TS, 0),
    ]


def test_unranked_item_can_enter_top_n_in_later_batch(spark, folder, deliver):
    job = TrendingItems(
        spark, folder, frame(spark, [(9,), (None,)], "user_id BIGINT"), limit=2
    )
    views = [(1, item, 1, "pv", HOUR_START_TS) for item in (1, 2, 3)]
    assert deliver(job, views) == [(HOUR_START_TS, 1, 1, 1), (HOUR_START_TS, 2, 2, 1)]
    new_events = [
        (2, 3, 1, "buy", HOUR_START_TS + 9),
        (1, 2, 1, "buy", HOUR_START_TS + 9),
        (9, 2, 1, "pv", HOUR_START_TS + 9),
    ]
    assert deliver(job, new_events) == [
        (HOUR_START_TS, 1, 3, 2),
        (HOUR_START_TS, 2, 1, 1),
    ]


def test_csv_files_are_extracted_once_and_malformed_lines_quarantined(
    spark, folder, tmp_path
):
    job = CsvExtract(spark, folder)
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    for file_name in ("a.csv", "b.csv"):
        # The last line is deliberately malformed.
        (input_dir / file_name).write_text(f"1,2,3,pv,{HOUR_START_TS}\n\n1;2;3\n")
        actual = collect_rows(job.run(spark.readStream.text(str(input_dir))))
        delete_last_commit(job)
    assert actual == [(1, 2, 3, "pv", HOUR_START_TS)] * 2
    assert collect_rows(job.read_quarantine()) == [
        (n, "1;2;3", "malformed") for n in ("a.csv", "b.csv")
    ]
