"""Batch pipeline that turns a raw CSV log into the final, bot-free table of sessionized events.

Each step ends by writing a completion marker to its output directory. Overwriting a directory
deletes its marker first, so partial output never has one. A marker also records the marker IDs of
its upstream steps, so stale output from other data is never mistaken for this run's.
"""

import dataclasses
import datetime
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.bots import filter_to_suspects
from shoptrail.plans import run_record
from shoptrail.plans.steps import (
    Audit,
    save_cleaned,
    save_deduplicated,
    save_final,
    save_flagged_users,
    save_funnel,
    save_sessionized,
    save_users,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources import filesystem
from shoptrail.sources.event_files import read_by_behavior, read_event_csv
from shoptrail.sources.scratch import Stored, scratch_scope

STEP_MARKER_FILE = "_receipt.json"

# Maps each step (named after its output directory) to the upstream steps it reads from.
STEP_DEPENDENCIES = {
    "cleaned": (),
    "sessionized": ("cleaned",),
    "deduplicated": ("sessionized",),
    "users": ("cleaned",),
    "funnel": ("users",),
    "flagged_users": ("cleaned", "users"),
    "final": ("sessionized", "flagged_users"),
}
PUBLISHED_STEPS = ("funnel", "final")


class StepNotFinished(RuntimeError):
    """Raised when a required upstream step has not completed."""


class BatchRun:
    """Runs the extract, transform and load stages against an output and a temp directory.

    The stages share state only through these directories, so each can run in its own application.

    Args:
        output_dir: Directory for ``final``, ``funnel`` and ``run_records``.
        temp_dir: Directory for the intermediate output of the other steps.
        reuse: Reuse the output of completed steps instead of recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        temp_dir: str,
        rules: Rules = DEFAULT_RULES,
        reuse: bool = False,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.temp_dir = temp_dir
        self.rules = rules
        self.reuse = reuse
        self._reused_seconds = 0.0

    def folder(self, step: str) -> str:
        """Return the output directory of a step."""
        return f"{self.output_dir if step in PUBLISHED_STEPS else self.temp_dir}/{step}"

    @property
    def records_folder(self) -> str:
        """Directory containing the records of all runs that wrote to ``output_dir``."""
        return f"{self.output_dir}/run_records"

    def extract(self, source: str | DataFrame, run_id: str = "") -> Audit:
        """Clean the raw log (a CSV path or a DataFrame) and write it partitioned by behavior."""

        def write_cleaned(path: str) -> Audit:
            log = (
                read_event_csv(self.spark, source)
                if isinstance(source, str)
                else source
            )
            return save_cleaned(log, path, self.rules)

        return self._step("cleaned", write_cleaned, run_id)

    def transform(self) -> Audit:
        """Deduplicate and sessionize the cleaned log, compute the funnel and flag bots.

        Sessionization drops duplicates during its sort, so the deduplicated table is copied from
        its output and the log is shuffled only once. The funnel and bot detection share one
        per-user summary, whose elapsed time is attributed to bot detection.
        """
        partition_audits = self._require("cleaned")["audit"]["partitions"]
        row_counts = {
            name: partition["rows"] for name, partition in partition_audits.items()
        }
        rules, run_step = self.rules, self._step
        valid_rows = read_by_behavior(self.spark, self.folder("cleaned"))
        session_audit = run_step(
            "sessionized", lambda path: save_sessionized(valid_rows, path, rules)
        )
        events = self._read("sessionized", schemas.SESSIONIZED_EVENTS)
        dedup_audit = run_step(
            "deduplicated",
            lambda path: save_deduplicated(events, row_counts, path, rules),
        )

        users_audit = run_step(
            "users", lambda path: save_users(valid_rows, path, rules)
        )
        users = self.spark.read.parquet(self.folder("users"))
        funnel_audit = run_step("funnel", lambda path: save_funnel(users, path))
        screening = filter_to_suspects(
            valid_rows, Stored(users, users_audit["users"], users_audit)
        )
        flagged_audit = run_step(
            "flagged_users", lambda path: save_flagged_users(screening, path, rules)
        )
        abnormal_audit = {
            **flagged_audit,
            "elapsed": users_audit["elapsed"] + flagged_audit["elapsed"],
        }
        return {
            "dedup": dedup_audit,
            "session": session_audit,
            "funnel": funnel_audit,
            "abnormal": abnormal_audit,
        }

    def load(self) -> Audit:
        """Write the final table from the saved sessionized events, excluding flagged users."""

        def write_final(path: str) -> Audit:
            sessionized = self._read("sessionized", schemas.SESSIONIZED_EVENTS)
            flagged_users = self._read("flagged_users", schemas.FLAGGED_USERS)
            return save_final(sessionized, flagged_users, path)

        return self._step("final", write_final)

    def complete(self, source: str | DataFrame, run_id: str) -> Audit:
        """Run all three stages, then save and return the run record."""
        start_time = time.monotonic()
        self._reused_seconds = 0.0
        stage_audits = self.extract(source, run_id), self.transform(), self.load()
        elapsed_seconds = time.monotonic() - start_time + self._reused_seconds
        record = run_record.build_run_record(
            *stage_audits, elapsed_seconds, datetime.date.today()
        )
        return run_record.save(
            self.spark, record, f"{self.records_folder}/{run_id}.json"
        )

    def final_table(self) -> DataFrame:
        """Read the final table, raising ``StepNotFinished`` if it is incomplete or stale."""
        self._require("final")
        return self._read("final", schemas.SESSIONIZED_EVENTS)

    def _read(self, step: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder(step))

    def _step(
        self, step: str, step_fn: Callable[[str], Audit], origin: str = ""
    ) -> Audit:
        upstream_ids = [self._require(name)["id"] for name in STEP_DEPENDENCIES[step]]
        existing_marker = self._receipt(step) if self.reuse else None
        if existing_marker and existing_marker["origin"] == origin:
            self._reused_seconds += existing_marker["audit"]["elapsed"]
            return existing_marker["audit"]

        with scratch_scope(self.spark):
            audit = step_fn(self.folder(step))
        marker = {
            "id": uuid.uuid4().hex,
            "origin": origin,
            "inputs": upstream_ids,
            "audit": audit,
        }
        filesystem.write_text(
            self.spark, f"{self.folder(step)}/{STEP_MARKER_FILE}", json.dumps(marker)
        )
        return audit

    def _receipt(self, step: str) -> dict | None:
        """Return the step's completion marker, or None if it is missing or an input was rewritten."""
        path = f"{self.folder(step)}/{STEP_MARKER_FILE}"
        if not filesystem.exists(self.spark, path):
            return None
        marker = json.loads(filesystem.read_text(self.spark, path))
        upstream_ids = [
            (self._receipt(name) or {}).get("id") for name in STEP_DEPENDENCIES[step]
        ]
        return marker if marker["inputs"] == upstream_ids else None

    def _require(self, step: str) -> dict:
        marker = self._receipt(step)
        if marker is None:
            raise StepNotFinished(
                f"{self.folder(step)} is missing, unfinished or out of date"
            )
        return marker


def new_run_id() -> str:
    """Generate a unique run ID prefixed with today's date."""
    return f"{datetime.date.today().isoformat()}-{uuid.uuid4().hex[:12]}"


def start(
    spark: SparkSession, csv_path: str, temp_dir: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Save a new run's input path and rules to ``temp_dir`` for use by ``resume``.

    Returns:
        The run ID.
    """
    run_config = {
        "run_id": new_run_id(),
        "csv_path": csv_path,
        "rules": dataclasses.asdict(rules),
    }
    path = f"{temp_dir}/started/{time.time_ns()}.json"
    filesystem.write_text(spark, path, json.dumps(run_config))
    return run_config["run_id"]


def run(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    temp_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> Audit:
    """Process a CSV log end to end, overwriting previous output. Errors propagate to the caller.

    Returns:
        The run record, which is also saved under ``output_dir``.
    """
    run_id = start(spark, csv_path, temp_dir, rules)
    return BatchRun(spark, output_dir, temp_dir, rules).complete(csv_path, run_id)


def resume(spark: SparkSession, output_dir: str, temp_dir: str) -> Audit:
    """Resume the most recently started run in these directories, skipping completed steps."""
    config_paths = filesystem.glob(spark, f"{temp_dir}/started/*.json")
    if not config_paths:
        raise StepNotFinished(f"no run was started in {temp_dir}")
    run_config = json.loads(filesystem.read_text(spark, config_paths[-1]))
    rules = Rules(
        **{**run_config["rules"], "behaviors": tuple(run_config["rules"]["behaviors"])}
    )
    batch = BatchRun(spark, output_dir, temp_dir, rules, reuse=True)
    return batch.complete(run_config["csv_path"], run_config["run_id"])
