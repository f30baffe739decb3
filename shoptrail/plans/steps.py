"""The steps of the batch run. Each writes one folder, and logs and returns its audit.

Counts come from the written files' metadata, or are observed in the stage that writes them. Either
way the data is not scanned again, and a task that is retried is not counted twice.
"""

import functools
import json
import logging
import time
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from shoptrail import schemas
from shoptrail.functions.events import behavior_counts
from shoptrail.operators.bots import Screening, count_abnormal_sessions, mark_suspects
from shoptrail.operators.cleaning import clean
from shoptrail.operators.funnel import funnel_from_user_flags, stages_reached
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sessionize import sessionize
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.event_files import (
    read_by_behavior,
    get_table_size_bytes,
    write_by_behavior,
    write_table,
)
from shoptrail.sources.scratch import as_materialized

logger = logging.getLogger(__name__)

Audit = dict[str, Any]

BYTES_PER_MB = 1024 * 1024


def _audited(step: Callable[..., Audit]) -> Callable[..., Audit]:
    """Add the step's ``elapsed`` seconds to its audit and log the result.

    All behaviors are written in one pass, so each is given the time of that pass.
    """

    @functools.wraps(step)
    def timed(*args, **kwargs) -> Audit:
        started = time.monotonic()
        audit = step(*args, **kwargs)
        elapsed = time.monotonic() - started
        for section in (audit, *audit.get("partitions", {}).values()):
            section["elapsed"] = elapsed
        logger.info("%s: %s", step.__name__, json.dumps(audit))
        return audit

    return timed


def _percentage(part: int, whole: int) -> float:
    return round(part / whole * 100, 4) if whole else 0.0


@_audited
def save_cleaned(log: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> Audit:
    """Store the valid rows by behavior; report rows read, kept and dropped."""
    seen = Observation()
    write_by_behavior(clean(log.observe(seen, F.count("*").alias("rows")), rules), path)

    read = seen.get["rows"]
    counts = count_rows_by_behavior(read_by_behavior(log.sparkSession, path), rules)
    dropped = read - sum(counts.values())
    return {
        "raw_rows": read,
        "valid_rows": read - dropped,
        "filtered_rows": dropped,
        "filtered_ratio": _percentage(dropped, read),
        "partitions": {
            name: {"rows": counts[name], "file": f"{path}/behavior_type={name}"}
            for name in rules.behaviors
        },
    }


@_audited
def save_deduplicated(
    events: DataFrame,
    valid_rows: Mapping[str, int],
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> Audit:
    """Store distinct ``events`` by behavior; report how many of each one's ``valid_rows`` went."""
    write_by_behavior(events, path)
    before = {name: valid_rows.get(name, 0) for name in rules.behaviors}
    after = count_rows_by_behavior(read_by_behavior(events.sparkSession, path), rules)

    def figures(rows_in: int, rows_out: int) -> Audit:
        return {
            "rows_before": rows_in,
            "rows_after": rows_out,
            "dup_count": rows_in - rows_out,
            "dup_ratio": _percentage(rows_in - rows_out, rows_in),
        }

    return {
        **figures(sum(before.values()), sum(after.values())),
        "partitions": {
            name: figures(before[name], after[name]) for name in rules.behaviors
        },
    }


def count_rows_by_behavior(
    rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Count each behavior's rows. On a table partitioned by behavior, this reads no column."""
    return dict(zip(rules.behaviors, rows.agg(*behavior_counts(rules, "rows")).first()))


@_audited
def save_sessionized(rows: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> Audit:
    """Store the events of valid rows with their sessions; report the exact number of both."""
    seen = Observation()
    totals = F.count("*").alias("total_rows"), count_if("is_new_session").alias(
        "session_count"
    )
    write_table(sessionize(rows, rules).observe(seen, *totals), path)
    return dict(seen.get)


@_audited
def save_users(rows: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> Audit:
    """Store, from one pass over the log, what the funnel and the bot rule need of each user."""
    seen = Observation()
    totals = F.count("*").alias("users"), count_if("suspect").alias("suspects")
    write_table(
        mark_suspects(rows, rules, stages_reached()).observe(seen, *totals), path
    )
    return dict(seen.get)


@_audited
def save_funnel(users: DataFrame, path: str) -> Audit:
    """Store the funnel of users with stage flags as one CSV file with a header; report its rows."""
    funnel_from_user_flags(users).coalesce(1).write.mode("overwrite").csv(
        path, header=True
    )
    written = users.sparkSession.read.csv(path, schemas.FUNNEL, header=True)
    return {"stages": [stage.asDict() for stage in written.collect()]}


@_audited
def save_flagged_users(
    screening: Screening, path: str, rules: Rules = DEFAULT_RULES
) -> Audit:
    """Store the bot-like users; report how many there are, and their share of all users."""
    seen = Observation()
    flagged = count_abnormal_sessions(screening.suspect_rows, rules)
    write_table(flagged.observe(seen, F.count("*").alias("users")), path)
    count = seen.get["users"]
    return {
        "abnormal_user_count": count,
        "global_users": screening.users,
        "abnormal_ratio": _percentage(count, screening.users),
    }


@_audited
def save_final(sessionized: DataFrame, flagged: DataFrame, path: str) -> Audit:
    """Store the events of unflagged users; count and measure the files that were written.

    Session ids are kept as they are, so removed users leave holes in the numbering.
    """
    spark = sessionized.sparkSession
    bots = as_materialized(flagged.select("user_id"))
    write_table(join_lookup(sessionized, bots, ["user_id"], "left_anti"), path)
    written = spark.read.schema(sessionized.schema).parquet(path).count()
    size = get_table_size_bytes(spark, path)
    return {
        "file_path": path,
        "row_count": written,
        "removed_rows": sessionized.count() - written,
        "file_size_bytes": size,
        "file_size_mb": round(size / BYTES_PER_MB, 2),
    }
