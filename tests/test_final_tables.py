"""Tests for final table comparison and sorted export."""

import json

import pyarrow.parquet as pq

from shoptrail import schemas
from shoptrail.plans import differences, exports
from tests.datasets import T, make_random_log
from tests.support import assert_rows_equal, frame


def test_missing_extra_and_changed_rows_are_reported(spark, tmp_path):
    def make_sessionized_df(*rows):
        events = [
            (user, None, category, "pv", T, None, True, session_id)
            for user, category, session_id in rows
        ]
        return frame(spark, events, schemas.SESSIONIZED_EVENTS)

    common = [(1, None, "1"), (5, 1, "5")]
    v1_df = make_sessionized_df(
        *common, (2, 1, "2"), (4, 1, "4"), (6, 1, "6"), (6, 2, "7")
    )
    v2_df = make_sessionized_df(
        *common, (3, 1, "3"), (4, None, "04"), (5, 1, "5"), (6, 1, "7"), (6, 2, "6")
    )
    diff_df = differences.save_differences(v1_df, v2_df, str(tmp_path))
    assert_rows_equal(
        diff_df.drop("item_id", "behavior_type", "timestamp"),
        [
            (2, "missing", 1, 0, None),
            (3, "extra", 0, 1, None),
            (4, "changed", 1, 1, "category_id,session_id"),
            (5, "changed", 1, 2, ""),
            (6, "changed", 2, 2, ""),
        ],
    )
    summary = json.loads((tmp_path / differences.SUMMARY_FILE).read_text())
    assert summary == {"v1_rows": 6, "v2_rows": 7, "equal": False}
    assert differences.differences(v1_df, v1_df).isEmpty()


def test_exported_files_are_sorted_by_user_and_timestamp(spark, tmp_path):
    exported_df = exports.export_sorted_final(
        frame(spark, make_random_log(seed=4)), str(tmp_path), files=3
    )
    files = sorted(tmp_path.glob("*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) == 3
    assert written_rows == sorted(
        written_rows, key=lambda row: (row["user_id"], row["timestamp"])
    )
    assert (
        written_rows
        == exported_df.orderBy("row_no").drop("row_no").toArrow().to_pylist()
    )
