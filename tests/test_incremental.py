"""Tests for incremental tables with late-arriving events, replayed deliveries and failures."""

import datetime
import itertools
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pyarrow.parquet as pq
import pytest

from shoptrail.incremental.bot_purge import BotFreeEvents
from shoptrail.incremental.daily_traffic import DailyTraffic
from shoptrail.incremental.events import MergedEvents
from shoptrail.incremental.sessions import MergedSessions
from shoptrail.sources import filesystem
from tests.datasets import T, every
from tests.support import assert_rows_equal, frame, collect_rows


def apply_with_commit_failures(job, delivery_id, df):
    """Apply a delivery, failing once before each commit, then replay it to test idempotency."""
    write_text = filesystem.write_text
    failed_paths = set()

    def fail_once_per_path(spark, path, text):
        if path not in failed_paths:
            failed_paths.add(path)
            raise InterruptedError
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_text", fail_once_per_path)
        for retries in itertools.count():
            try:
                job.apply(delivery_id, df)
                break
            except InterruptedError:
                continue
    assert retries > 0
    job.apply(delivery_id, df)


def test_upsert_updates_categories_without_overwriting_with_null(spark, tmp_path):
    job = MergedEvents(spark, str(tmp_path))
    job.apply(
        0, frame(spark, [(1, 1, 5, "pv", T), (1, None, 5, "pv", T), (1, 3, 5, "pv", T)])
    )
    updates = [(1, 1, None, "pv", T), (1, None, 9, "pv", T), (1, None, 8, "pv", T)]
    apply_with_commit_failures(
        job, 2, frame(spark, [*updates, (2, 1, 7, "buy", T), (0, 1, 7, "buy", T)])
    )
    assert_rows_equal(
        job.read(),
        [
            (1, 1, 5, "pv", T, 0, 2),
            (1, None, 8, "pv", T, 0, 2),
            (1, 3, 5, "pv", T, 0, 0),
            (2, 1, 7, "buy", T, 2, 2),
        ],
    )
    assert job.table.written(2).count() == 3


@pytest.mark.parametrize("job_class", [MergedSessions, BotFreeEvents, DailyTraffic])
def test_next_delivery_is_rejected_after_partial_commit(
    spark, tmp_path, job_class, monkeypatch
):
    job = job_class(spark, str(tmp_path))
    events_df = frame(spark, every(60, 3, user=1))
    fail_second_commit = Mock(
        wraps=filesystem.write_text, side_effect=[DEFAULT, InterruptedError]
    )
    monkeypatch.setattr(filesystem, "write_text", fail_second_commit)
    with pytest.raises(InterruptedError):
        job.apply(0, events_df)
    with pytest.raises(ValueError, match="delivery 0 stopped midway"):
        job.apply(1, events_df)


def test_late_event_merges_sessions_without_rewriting_others(spark, tmp_path):
    job = MergedSessions(spark, str(tmp_path))
    events = every(3600, 3, user=1)
    job.apply(0, frame(spark, events))
    late_events = [(1, 1, 1, "buy", T + 1800), events[2], (2, 1, 1, "pv", T)]
    apply_with_commit_failures(job, 1, frame(spark, late_events))
    changed_sessions = [(1, T, T + 3600, 3, 2), (2, T, T, 1, 0)]
    assert_rows_equal(job.sessions.written(1), changed_sessions)
    assert_rows_equal(job.read(), [*changed_sessions, (1, T + 7200, T + 7200, 1, 1)])


def test_purges_all_stored_events_of_newly_flagged_user(spark, tmp_path):
    job = BotFreeEvents(spark, str(tmp_path))
    human_events = every(60, 3, user=2)
    job.apply(
        0,
        frame(
            spark, every(1800, 17, user=1) + human_events[:2] + every(1800, 18, user=3)
        ),
    )
    delivery = [
        (1, 1, 1, "pv", T + 28801),
        *human_events[1:],
        (3, 1, 1, "buy", T + 99999),
    ]
    apply_with_commit_failures(job, 1, frame(spark, delivery))
    assert_rows_equal(job.read(), human_events)
    assert collect_rows(job.flagged.read()) == [(1,), (3,)]
    assert collect_rows(job.history.read()) == [(0, 1, 0, 19, 19), (1, 1, 17, 1, 3)]


def test_purged_events_can_be_erased_from_disk(spark, tmp_path):
    job = BotFreeEvents(spark, str(tmp_path))
    bot_events = every(1800, 18, user=1)
    job.apply(0, frame(spark, bot_events[:17] + every(60, 2, user=2)))
    job.apply(1, frame(spark, bot_events[17:]))
    assert len(BotFreeEvents(spark, str(tmp_path)).erase_purged()) == 2
    assert job.erase_purged() == []

    files = (tmp_path / "events").rglob("*.parquet")
    assert [
        u for f in files for u in pq.ParquetFile(f).read()["user_id"].to_pylist()
    ] == [2, 2]
    job.apply(2, frame(spark, bot_events + every(60, 3, user=2)))
    assert_rows_equal(job.read(), every(60, 3, user=2))


def test_upsert_prunes_partitions_and_merges_on_read_without_shuffle(
    spark, tmp_path, capsys
):
    job = MergedEvents(spark, str(tmp_path))
    events = every(86400, 2, user=1)
    job.apply(0, frame(spark, events))
    # Corrupt the other date partition so that any attempt to read it fails.
    (other_partition_file,) = tmp_path.rglob("event_date=2017-11-26/*.parquet")
    other_partition_file.write_bytes(b"not Parquet")
    job.apply(1, frame(spark, events[:1]))
    assert job.table.written(1).first().first_delivery == 0

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    job.read().explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in capsys.readouterr().out


def test_only_affected_date_partitions_are_recomputed(spark, tmp_path):
    job = DailyTraffic(spark, str(tmp_path))
    events = every(86400, 3, user=1)
    job.apply(0, frame(spark, events))
    unaffected_partition = Path(job.figures_path, "event_date=2017-11-26")
    files_before = sorted(unaffected_partition.iterdir())
    apply_with_commit_failures(
        job, 1, frame(spark, [(1, 2, 1, "pv", T), (2, 2, 1, "pv", T), events[2]])
    )
    assert sorted(unaffected_partition.iterdir()) == files_before
    assert collect_rows(job.read()) == [
        (datetime.date(2017, 11, 25), "pv", 3, 2, 1),
        (datetime.date(2017, 11, 26), "pv", 1, 1, 0),
        (datetime.date(2017, 11, 27), "pv", 1, 1, 1),
    ]
