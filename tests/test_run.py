"""Test batch run outputs, run records, failure handling and resuming."""

import json
import shutil
from pathlib import Path

import pytest

from shoptrail import schemas
from shoptrail.__main__ import main
from shoptrail.plans import queries, run, run_record
from shoptrail.plans.checks import check_final_table, count_session_rows
from shoptrail.plans.run import BatchRun, StepNotFinished
from shoptrail.reports.runs import record_checks
from shoptrail.sources.event_files import read_by_behavior
from tests.datasets import BOUNDARY_LOG, T, every, make_record_body
from tests.support import frame, collect_rows, sql_rows


def write_csv(path: Path, rows) -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def make_batch_run(spark, base_dir: Path) -> BatchRun:
    return BatchRun(spark, str(base_dir / "output"), str(base_dir / "temp"))


def read_step_markers(batch: BatchRun) -> dict[str, str]:
    paths = {
        step: Path(batch.folder(step), run.STEP_MARKER_FILE)
        for step in run.STEP_DEPENDENCIES
    }
    return {step: path.read_text() for step, path in paths.items() if path.exists()}


@pytest.fixture(scope="module")
def finished_folder(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("finished")
    batch = make_batch_run(spark, base_dir)
    run.run(
        spark,
        write_csv(base_dir / "log.csv", BOUNDARY_LOG),
        batch.output_dir,
        batch.temp_dir,
    )
    return base_dir


@pytest.fixture
def finished(spark, finished_folder, tmp_path) -> BatchRun:
    """Return a per-test copy of a completed run on the boundary log."""
    return make_batch_run(spark, shutil.copytree(finished_folder, tmp_path / "copy"))


def test_final_table_excludes_flagged_user_and_preserves_session_ids(finished):
    sessions = collect_rows(count_session_rows(finished.final_table()))
    assert sum(row_count for _, _, row_count in sessions) == 43
    user_by_session = {int(session_id): user for session_id, user, _ in sessions}
    assert user_by_session == {1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 4, 7: 5, 10: 7}


def test_checks_pass_valid_table_and_report_violations_by_type(spark, finished):
    valid_df = finished.final_table()
    assert set(dict(collect_rows(check_final_table(valid_df))).values()) == {0}

    # Inject a duplicate, a second user in session 3, an invalid row and a bot with stored gaps of 0.
    bad_rows = [
        (1, 10, 100, "pv", T, 0, False, "1"),
        (8, 1, 1, "pv", T, None, True, "3"),
        (0, 1, 1, "pv", T, 5, True, "50"),
        *((*row, 0, False, "51") for row in every(1800, 18, user=9)),
    ]
    corrupted_df = valid_df.union(frame(spark, bad_rows, schemas.SESSIONIZED_EVENTS))
    assert dict(collect_rows(check_final_table(corrupted_df))) == {
        "invalid_rows": 1,
        "wrong_start_flags": 1,
        "repeated_events": 1,
        "sessions_of_several_users": 1,
        "sessions_without_one_start": 2,
        "sessions_with_wrong_pauses": 1,
        "sessions_split_without_pause": 0,
        "wrong_pauses_before_sessions": 0,
        "bot_like_users": 1,
    }


def test_checks_recompute_gap_between_sessions(spark):
    split_session_rows = [
        (1, 1, 1, "pv", T, None, True, "1"),
        (1, 1, 1, "pv", T + 10, None, True, "2"),
    ]
    result_df = check_final_table(
        frame(spark, split_session_rows, schemas.SESSIONIZED_EVENTS)
    )
    assert collect_rows(result_df.filter("violations > 0")) == [
        ("sessions_split_without_pause", 1),
        ("wrong_pauses_before_sessions", 1),
    ]


def test_stage_outputs_are_partitioned_by_behavior(spark, finished):
    for step, expected_count in (("cleaned", 65), ("deduplicated", 62)):
        assert read_by_behavior(spark, finished.folder(step)).count() == expected_count
        assert len(list(Path(finished.folder(step)).glob("behavior_type=*"))) == 4


def test_funnel_is_written_as_single_csv_with_header(finished):
    [path] = Path(finished.folder("funnel")).glob("*.csv")
    assert path.read_text().splitlines() == [
        "stage_order,stage,users,step_rate_pct,overall_rate_pct",
        "1,view,6,100.0000,100.0000",
        "2,fav_or_cart,3,50.0000,50.0000",
        "3,buy,3,100.0000,50.0000",
    ]


def test_run_record_contains_all_audit_metrics(spark, finished):
    [record] = run_record.read(spark, finished.records_folder).collect()
    extract = record.extract
    dedup = record.transform.dedup
    load = record.load
    assert extract[:4] == (73, 65, 8, 10.9589)
    partition_row_counts = {
        name: partition.rows for name, partition in extract.partitions.items()
    }
    assert partition_row_counts == {"pv": 51, "fav": 1, "cart": 10, "buy": 3}
    assert dedup[:4] == (65, 62, 3, 4.6154)
    assert dedup.partitions["pv"][:4] == (51, 48, 3, 5.8824)
    assert record.transform.session[:2] == (62, 10)
    assert record.transform.abnormal[:3] == (1, 7, 14.2857)
    assert (load.row_count, load.removed_rows) == (43, 19)
    files = Path(finished.folder("final")).glob("*.parquet")
    assert load.file_size_bytes == sum(path.stat().st_size for path in files)
    assert (
        record.total_elapsed_seconds
        > extract.elapsed + dedup.elapsed + load.elapsed
        > 0
    )


def test_saved_records_pass_history_checks(spark, finished):
    history_df = run_record.read_as_history(spark, finished.records_folder, 1, "v2")
    assert collect_rows(record_checks(history_df).drop("run_id")) == [(True,) * 6]


def test_rerun_overwrites_output_and_appends_run_record(finished, tmp_path, capsys):
    csv_path = write_csv(
        tmp_path / "small.csv", [(9, 1, 1, "pv", T), (9, 1, 1, "pv", T + 61)]
    )
    main(
        [
            "run",
            csv_path,
            "--output",
            finished.output_dir,
            "--temp",
            finished.temp_dir,
            "--gap",
            "60",
        ]
    )
    assert (
        json.loads(capsys.readouterr().out)["transform"]["session"]["session_count"]
        == 2
    )
    assert finished.final_table().count() == 2
    assert len(list(Path(finished.folder("cleaned")).glob("behavior_type=*"))) == 1
    assert len(list(Path(finished.records_folder).glob("*.json"))) == 2


# Synthetic malformed lines: a non-numeric ID, too few fields, too many, and one cleaning would drop.
@pytest.mark.parametrize(
    "line", [f"x,2,3,pv,{T}", "1,2,3", f"1,2,3,pv,{T},6", "0,x,3,pv,5"]
)
def test_malformed_line_fails_run(spark, tmp_path, line):
    batch = make_batch_run(spark, tmp_path)
    csv_path = write_csv(tmp_path / "log.csv", [*BOUNDARY_LOG, [line]])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run.run(spark, csv_path, batch.output_dir, batch.temp_dir)
    assert not read_step_markers(batch) and not Path(batch.output_dir).exists()


def test_missing_log_fails_run_and_preserves_previous_output(spark, finished, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run.run(
            spark, str(tmp_path / "absent.csv"), finished.output_dir, finished.temp_dir
        )
    assert finished.final_table().count() == 43
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run.resume(spark, finished.output_dir, finished.temp_dir)


def test_stages_raise_when_run_out_of_order(spark, tmp_path):
    batch = make_batch_run(spark, tmp_path)
    for stage in (batch.transform, batch.load, batch.final_table):
        with pytest.raises(StepNotFinished):
            stage()
    with pytest.raises(StepNotFinished):
        run.resume(spark, batch.output_dir, batch.temp_dir)


@pytest.mark.parametrize("step", ["sessionized", "flagged_users"])
def test_load_rejects_partially_written_input(finished, step):
    Path(finished.folder(step), run.STEP_MARKER_FILE).unlink()
    with pytest.raises(StepNotFinished, match=step):
        finished.load()


def test_load_rejects_stale_sessions_after_new_extract(spark, finished):
    finished.extract(frame(spark, [(9, 1, 1, "pv", T)]))
    with pytest.raises(StepNotFinished):
        finished.load()


def test_resume_after_failure_in_each_step_matches_uninterrupted_run(
    spark, finished, tmp_path
):
    batch = make_batch_run(spark, tmp_path)
    run.start(spark, write_csv(tmp_path / "log.csv", BOUNDARY_LOG), batch.temp_dir)

    for completed_count, step in enumerate(run.STEP_DEPENDENCIES):

        def fail_after_partial_write(*_, step_dir=batch.folder(step)):
            frame(spark, BOUNDARY_LOG[:3]).write.parquet(step_dir)
            raise InterruptedError

        markers_before = read_step_markers(batch)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(run, f"save_{step}", fail_after_partial_write)
            run.resume(spark, batch.output_dir, batch.temp_dir)
        assert len(read_step_markers(batch)) == completed_count
        assert markers_before.items() <= read_step_markers(batch).items()

    record = run.resume(spark, batch.output_dir, batch.temp_dir)
    assert collect_rows(batch.final_table()) == collect_rows(finished.final_table())
    assert run.resume(spark, batch.output_dir, batch.temp_dir) == record


def test_load_audit_counts_written_and_removed_rows(spark, awkward_dir):
    [(written_count, removed_count, size_bytes, size_mb)] = collect_rows(
        queries.load_final_log(spark, awkward_dir)
    )
    counts_sql = "SELECT (SELECT count(*) FROM bot_free), count(*) FROM log_events"
    assert [(written_count, written_count + removed_count)] == sql_rows(
        awkward_dir, counts_sql
    )
    assert size_mb == round(size_bytes / 2**20, 2) > 0


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "cleaning_audit" in capsys.readouterr().out
    main(
        [
            "query",
            "cleaning_audit",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).first().filtered_rows > 0


def test_cli_compares_two_runs(spark, finished, tmp_path):
    (tmp_path / "old.json").write_text(make_record_body([1000] * 6))
    record_paths = [str(tmp_path / "old.json"), finished.records_folder]
    main(["compare", *record_paths, "--output", str(tmp_path / "compared")])
    comparison_df = spark.read.json(str(tmp_path / "compared" / "comparison"))
    changes = {row.metric: row.change_pct for row in comparison_df.collect()}
    assert changes["final_row_count"] == 437.5 and changes["total_seconds"] < 0
