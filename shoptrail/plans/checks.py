"""Data quality checks that the final table must pass before downstream use."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from shoptrail.functions.events import is_valid
from shoptrail.operators.bots import flagged_users
from shoptrail.operators.cleaning import clean, count_duplicates
from shoptrail.operators.ordered import hour_block, previous, with_previous
from shoptrail.operators.sessions import is_session_start
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize


def count_session_rows(table: DataFrame) -> DataFrame:
    """Count rows per session and user, as a compact summary for comparing two runs."""
    return table.groupBy("session_id", "user_id").agg(count("*").alias("behavior_num"))


def check_final_table(table: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the number of ``violations`` per ``check_name``; all are 0 for a valid table.

    Only the table itself is read, so this also detects corruption after the run, such as missing or
    duplicated files, or rows from another run.
    """
    timediff = col("timediff")
    is_new_session = col("is_new_session")
    row_checks = table.agg(
        count_if(~is_valid(rules).eqNullSafe(True)).alias("invalid_rows"),
        count_if(
            ~is_new_session.eqNullSafe(is_session_start(timediff, rules.gap))
        ).alias("wrong_start_flags"),
    )
    session_checks = (
        table.groupBy("session_id")
        .agg(
            (F.min("user_id") != F.max("user_id")).alias("shared"),
            count_if(is_new_session).alias("starts"),
            try_subtract(F.max("timestamp"), F.min("timestamp")).alias("duration"),
            zeroifnull(try_sum(when(~is_new_session, timediff))).alias("paused"),
        )
        .agg(
            count_if("shared").alias("sessions_of_several_users"),
            count_if(col("starts") != 1).alias("sessions_without_one_start"),
            count_if(col("duration") != col("paused")).alias(
                "sessions_with_wrong_pauses"
            ),
        )
    )
    duplicate_check = count_duplicates(table).agg(
        count_if(col("copies") > 1).alias("repeated_events")
    )
    bot_check = flagged_users(clean(table, rules), rules).agg(
        count("*").alias("bot_like_users")
    )
    checks = (
        row_checks,
        session_checks,
        _check_session_gaps(clean(table, rules), rules.gap),
        duplicate_check,
        bot_check,
    )
    return functools.reduce(
        DataFrame.union,
        (check.unpivot([], None, "check_name", "violations") for check in checks),
    )


def _check_session_gaps(events: DataFrame, gap: int) -> DataFrame:
    """Validate the gap between each session's start and the end of the user's previous session."""
    sessions = events.groupBy("user_id", "session_id").agg(
        F.max("timestamp").alias("end"),
        F.max(when(col("is_new_session"), col("timediff"))).alias("stored_pause"),
        F.min("timestamp").alias("timestamp"),
    )
    sessions = materialize(sessions, "session-bounds").frame
    order = ["timestamp", "session_id"]
    timediff = col("timestamp") - previous("end")
    return with_previous(sessions, ["user_id"], order, hour_block(), carry=["end"]).agg(
        count_if(timediff <= gap).alias("sessions_split_without_pause"),
        count_if(~timediff.eqNullSafe(col("stored_pause"))).alias(
            "wrong_pauses_before_sessions"
        ),
    )
