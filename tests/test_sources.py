"""Round-trip tests for file formats, the change table and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail import schemas
from shoptrail.operators.cleaning import clean
from shoptrail.plans import exports, ingest
from shoptrail.sources import change_table, event_files, filesystem, scratch
from shoptrail.sources.change_table import (
    CHANGE_COLUMN,
    DELETE,
    INSERT,
    REPLACE,
    ChangeTable,
)
from shoptrail.sources.replay import stage_log_as_csv
from tests.datasets import (
    BOUNDARY_LOG,
    MALFORMED_LINES,
    INT64_MAX,
    every,
    make_random_log,
)
from tests.support import assert_rows_equal, frame, collect_rows


def test_csv_round_trip_preserves_edge_case_values(spark):
    texts = [None, " pv", "pv ", 'p,"v', '"pv"', "pv\\", "ｐｖ", "null", "x" * 5000]
    rows = [(INT64_MAX, -INT64_MAX - 1, None, text, 0) for text in texts] + [
        (None,) * 5
    ]
    assert_rows_equal(
        event_files.read_event_csv(spark, stage_log_as_csv(frame(spark, rows))), rows
    )


def test_reads_only_requested_partitions_and_skips_missing(spark, tmp_path):
    rows = every(1, 6, user=1, behaviors=("pv", "cart", "buy"))
    event_files.write_by_behavior(frame(spark, rows), str(tmp_path))
    result_df = event_files.read_partitions(
        spark, str(tmp_path), ["fav", "cart", "buy", "buy"]
    )
    assert_rows_equal(result_df, [row for row in rows if row[3] != "pv"])
    assert not [path for path in result_df.inputFiles() if "=pv" in path]
    with pytest.raises(FileNotFoundError):
        event_files.read_partitions(spark, str(tmp_path), ["fav"])


def test_export_is_globally_sorted_and_splits_skewed_user_across_files(spark, tmp_path):
    log_df = frame(spark, make_random_log(seed=3) + every(1, 2000, user=105))
    exports.export_sorted(log_df, str(tmp_path), files=6)
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("*.parquet"))
    ]
    sort_keys = [
        (row["user_id"], row["timestamp"]) for rows in rows_by_file for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert sum(any(row["user_id"] == 105 for row in rows) for rows in rows_by_file) > 2

    user_index = collect_rows(exports.build_user_index(spark, str(tmp_path)))
    assert [row[1] for row in user_index] == [1] + [
        row[2] + 1 for row in user_index[:-1]
    ]
    for user, first_pos, last_pos, first_ts, last_ts in user_index:
        assert (sort_keys[first_pos - 1], sort_keys[last_pos - 1]) == (
            (user, first_ts),
            (user, last_ts),
        )


def test_user_sample_keeps_all_rows_per_user_and_is_deterministic(spark, tmp_path):
    rows = make_random_log(seed=4, users=900, rows_per_user=5)
    summary = collect_rows(exports.export_sample(frame(spark, rows), str(tmp_path)))
    sampled_users = {row[0] for row in summary}
    assert 60 < len(sampled_users) < 120
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [row for row in rows if row[0] in sampled_users],
    )
    timestamps = [row[4] for row in rows if row[0] == summary[0][0]]
    assert summary[0][1:] == (len(timestamps), min(timestamps), max(timestamps))

    subset_sample_df = exports.sample_users(frame(spark, rows[:500]).repartition(3))
    assert_rows_equal(
        subset_sample_df, [row for row in rows[:500] if row[0] in sampled_users]
    )


def test_quarantine_records_file_name_and_text_of_rejected_lines(spark, tmp_path):
    (tmp_path / "day1.csv").write_text("\n".join(MALFORMED_LINES), encoding="utf-8")
    output_dir = str(tmp_path / "ingested")
    ingest.ingest(
        ingest.text_to_lines(spark.read.text(str(tmp_path / "day1.csv"))), output_dir
    )
    rejected_rows = ingest.read_quarantine(spark, output_dir).collect()
    assert ingest.read_valid_rows(spark, output_dir).count() == 4
    assert len(rejected_rows) == len(MALFORMED_LINES) - 5
    assert {row.file_name for row in rejected_rows} == {"day1.csv"}
    assert {row.line for row in rejected_rows} < set(MALFORMED_LINES)
    assert Path(output_dir, "status=valid", "behavior_type=pv").is_dir()


@pytest.fixture
def prices(spark, tmp_path) -> ChangeTable:
    schema = "item_id BIGINT, price BIGINT"
    table = ChangeTable(spark, str(tmp_path), schema, key=["item_id"])
    table.commit(0, frame(spark, [(1, 10), (2, 20), (None, 30)], schema))
    changes = [(None, 31, REPLACE), (2, None, DELETE), (3, 40, INSERT)]
    table.commit(5, frame(spark, changes, f"{schema}, {CHANGE_COLUMN} INT"))
    return table


def test_change_table_applies_changes_and_supports_time_travel(prices):
    assert_rows_equal(prices.read(), [(1, 10), (None, 31), (3, 40)])
    assert_rows_equal(prices.read(before=5), [(1, 10), (2, 20), (None, 30)])
    assert_rows_equal(prices.read(before=0), [])


def test_change_table_ignores_duplicate_and_rejects_out_of_order_commits(prices):
    prices.commit(5, prices.read())
    assert prices.read().count() == 3
    with pytest.raises(ValueError, match="moved past"):
        prices.commit(3, prices.read())


def test_change_table_is_unchanged_by_interrupted_commit(prices, monkeypatch):
    def fail_write(*_):
        raise InterruptedError

    doubled_df = prices.read().withColumns(
        {"price": col("price") * 2, CHANGE_COLUMN: lit(REPLACE)}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", fail_write)
        prices.commit(6, doubled_df)
    assert_rows_equal(prices.read(), [(1, 10), (None, 31), (3, 40)])
    prices.commit(6, doubled_df)
    assert_rows_equal(prices.read(), [(1, 20), (None, 62), (3, 80)])


def test_reads_skip_older_directories_after_compaction(spark, prices, monkeypatch):
    monkeypatch.setattr(change_table, "COMPACT_AFTER", 2)
    prices.commit(6, prices.read(before=0))
    update_df = frame(
        spark, [(1, 11, REPLACE)], f"item_id BIGINT, price BIGINT, {CHANGE_COLUMN} INT"
    )
    prices.commit(7, update_df)
    assert_rows_equal(prices.read(), [(1, 11), (None, 31), (3, 40)])
    input_files = prices.read().inputFiles()
    input_dirs = {
        path.partition(f"{prices.path}/")[2].split("/")[0] for path in input_files
    }
    assert input_dirs == {"snapshot-0000000006", "changes-0000000007"}


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    cleaned_df = clean(frame(spark, BOUNDARY_LOG))
    outer = scratch.materialize(cleaned_df, "outer", latest=F.max("timestamp"))
    with scratch.scratch_scope(spark):
        inner_file = scratch.materialize(cleaned_df, "inner").frame.inputFiles()[0]
        assert spark.conf.get(scratch.CHECKPOINT_SETTING) in inner_file
    assert not filesystem.exists(spark, inner_file)
    assert (outer.rows, outer.frame.count(), outer.measured) == (
        65,
        65,
        {"latest": 1514764799},
    )
    assert outer.frame.columns == schemas.EVENT_COLUMNS


def test_cluster_requires_explicit_checkpoint_dir():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_checkpoint_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_stub_session("yarn"))
