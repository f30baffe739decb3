"""Detect and remove bots based on abnormally long sessions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    repeat,
)

from shoptrail.operators.cleaning import distinct_events
from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.operators.sessions import build_session_table
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import Stored, materialize

# 64-bit words in each user's circular bitmap: five days of time buckets at the default gap.
_BITMAP_WORDS = 4


def is_too_long(rules: Rules) -> Column:
    """Return whether a session's duration strictly exceeds ``rules.max_duration``."""
    return col("session_end") - col("session_start") > rules.max_duration


def is_abnormal(rules: Rules) -> Column:
    """Return whether a session is too long and ``behavior_num`` meets the minimum event count."""
    return is_too_long(rules) & (col("behavior_num") >= rules.min_events)


class Screening(NamedTuple):
    """All rows of users who may have an overlong session, and the total user count."""

    suspect_rows: DataFrame
    users: int


def mark_suspects(
    df: DataFrame, rules: Rules = DEFAULT_RULES, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per user with a ``suspect`` flag for overlong sessions, plus ``aggregates``.

    A session has an event in every time bucket it spans, so an overlong one sets a long run of
    bits in the user's circular bitmap. Wraparound can cause false positives but never false
    negatives.
    """
    num_bits = 64 * _BITMAP_WORDS
    bucket_seconds = rules.gap + 1
    min_run = min((rules.max_duration + 1) // bucket_seconds + 1, num_bits)
    bit = pmod(floor(col("timestamp") / bucket_seconds), lit(num_bits)).cast("int")
    words = [
        expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))")
        for word in reversed(range(_BITMAP_WORDS))
    ]
    bitmap = concat(*(lpad(F.bin(word), 64, "0") for word in words))
    has_run = (sum(map(bit_count, words)) >= min_run) & repeat(bitmap, 2).contains(
        "1" * min_run
    )

    return (
        df.withColumn("bit", bit)
        .groupBy("user_id")
        .agg(has_run.alias("suspect"), *aggregates)
    )


def screen_users(df: DataFrame, rules: Rules = DEFAULT_RULES) -> Screening:
    """Prefilter cleaned events to the users who need sessionizing, using a single aggregation."""
    users = materialize(
        mark_suspects(df, rules), "screened-users", suspects=count_if("suspect")
    )
    return filter_to_suspects(df, users)


def filter_to_suspects(df: DataFrame, users: Stored) -> Screening:
    """Filter ``df`` by a materialized ``mark_suspects`` result that has a ``suspects`` count.

    If there are too many suspects to broadcast, all rows are kept, since sessionizing them is then
    cheaper than a shuffle join.
    """
    suspects = Stored(users.frame.filter("suspect"), users.measured["suspects"], {})
    suspects = suspects.select("user_id")
    if fits_broadcast(suspects):
        df = df.join(broadcast(suspects.frame), "user_id", "left_semi")
    return Screening(df, users.rows)


def count_abnormal_sessions(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize all of ``df`` and count ``abnormal_sessions`` for each user who has any."""
    keys = rules.detection_keys
    if rules.duration_implies_events:
        abnormal = build_session_table(df, keys, rules.gap).filter(is_too_long(rules))
    else:
        sessions = build_session_table(
            distinct_events(df), keys, rules.gap, behavior_num=count("*")
        )
        abnormal = sessions.filter(is_abnormal(rules))
    return abnormal.groupBy("user_id").agg(count("*").alias("abnormal_sessions"))


def flagged_users(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the users with abnormal sessions in the cleaned events, with a count for each."""
    return count_abnormal_sessions(screen_users(df, rules).suspect_rows, rules)


def remove_bots(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove all rows of flagged users from the cleaned events."""
    flagged = materialize(flagged_users(df, rules).select("user_id"), "flagged-users")
    return join_lookup(df, flagged, ["user_id"], "left_anti")
