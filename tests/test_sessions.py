"""Test sessionization, funnels and bot detection on boundary cases and against brute force."""

import pytest

from shoptrail.operators.bots import flagged_users, screen_users
from shoptrail.operators.cleaning import clean, deduplicate
from shoptrail.operators.funnel import funnel
from shoptrail.operators.sessionize import sessionize
from shoptrail.reports import funnels, sessions
from shoptrail.rules import Rules, Stage
from shoptrail.sources import tables
from tests.datasets import BOUNDARY_LOG, T, every, make_random_log
from tests.support import assert_rows_equal, frame, reference_sessions, collect_rows


@pytest.fixture(scope="module")
def valid_rows(spark):
    return clean(frame(spark, BOUNDARY_LOG))


def reference_sessionize(rows, gap):
    categories_by_event = {}
    for user, item, category, behavior, ts in rows:
        categories_by_event.setdefault(
            (user, ts, behavior, item is not None, item), set()
        ).add(category)
    sessionized_rows = []
    last_ts_by_user = {}
    session_id = 0
    for (user, ts, behavior, _, item), categories in sorted(
        categories_by_event.items()
    ):
        idle_seconds = ts - last_ts_by_user[user] if user in last_ts_by_user else None
        is_session_start = idle_seconds is None or idle_seconds > gap
        last_ts_by_user[user], session_id = ts, session_id + is_session_start
        category = min(categories - {None}, default=None)
        sessionized_rows.append(
            (
                user,
                item,
                category,
                behavior,
                ts,
                idle_seconds,
                is_session_start,
                str(session_id),
            )
        )
    return sessionized_rows


def test_gap_equal_to_timeout_does_not_split_session(valid_rows):
    assert_rows_equal(
        sessionize(valid_rows).filter("user_id = 1"),
        [
            (1, 10, 100, "cart", T, None, True, "1"),
            (1, 10, 100, "pv", T, 0, False, "1"),
            (1, 11, 100, "pv", T + 1800, 1800, False, "1"),
            (1, 11, 100, "buy", T + 3601, 1801, True, "2"),
        ],
    )


@pytest.mark.parametrize(("gap", "partitions"), [(1, 1), (1800, 7)])
def test_sessionize_matches_brute_force(spark, gap, partitions):
    rows = make_random_log(seed=gap, users=90, rows_per_user=20)
    result_df = sessionize(frame(spark, rows).repartition(partitions), Rules(gap=gap))
    assert_rows_equal(result_df, reference_sessionize(rows, gap))


@pytest.mark.usefixtures("as_if_large")
def test_sessionize_handles_skew_from_duplicates_and_distinct_items(spark):
    rows = make_random_log(seed=5) + [(100, 1, None, "pv", T)] * 300
    rows += [(101, item or None, 1, "pv", T + item % 3) for item in range(300)]
    assert_rows_equal(sessionize(frame(spark, rows)), reference_sessionize(rows, 1800))


def test_deduplicate_is_idempotent(valid_rows):
    deduplicated_df = deduplicate(valid_rows)
    assert deduplicated_df.count() == 62
    assert_rows_equal(deduplicate(deduplicated_df), collect_rows(deduplicated_df))


def test_alternating_behaviors_are_flagged_only_with_per_behavior_disabled(valid_rows):
    assert collect_rows(flagged_users(valid_rows)) == [(6, 1)]
    assert collect_rows(flagged_users(valid_rows, Rules(per_behavior=False))) == [
        (6, 1),
        (7, 1),
    ]


def test_duplicates_do_not_count_toward_event_threshold(spark):
    rows = every(7200, 9, user=1) * 2 + every(7200, 10, user=2)
    assert collect_rows(flagged_users(frame(spark, rows), Rules(gap=7200))) == [(2, 1)]


@pytest.mark.parametrize(
    "rules",
    [
        Rules(),
        Rules(gap=3600, max_duration=7200, min_events=9),
        Rules(gap=60, max_duration=0, min_events=3, per_behavior=False),
    ],
)
def test_flagged_users_match_brute_force(spark, rules):
    rows = make_random_log(seed=7, users=60)
    expected = {}
    for (user, *_), user_sessions in reference_sessions(
        rows, rules.gap, rules.per_behavior
    ).items():
        for timestamps in user_sessions:
            if (
                timestamps[-1] - timestamps[0] > rules.max_duration
                and len(timestamps) >= rules.min_events
            ):
                expected[user] = expected.get(user, 0) + 1
    assert 0 < len(expected) < 60
    assert_rows_equal(flagged_users(frame(spark, rows), rules), expected.items())


def test_screening_detects_session_just_over_max_duration_at_any_start_time(spark):
    rows = every(1800, 8, user=1000)
    for user in range(1, 600):
        start_ts = T + user * 877
        rows += [
            *every(1800, 17, user, start=start_ts),
            (user, 1, 1, "pv", start_ts + 28801),
        ]
    screening = screen_users(frame(spark, rows))
    assert screening.users == 600
    assert_rows_equal(
        screening.suspect_rows.select("user_id").distinct(),
        [(n,) for n in range(1, 600)],
    )


def test_funnel_stages_are_independent(spark):
    assert collect_rows(funnel(frame(spark, [(2, 20, 200, "buy", T)]))) == [
        (1, "view", 0, "100.0000", "100.0000"),
        (2, "fav_or_cart", 0, "0.0000", "0.0000"),
        (3, "buy", 1, "0.0000", "0.0000"),
    ]


def test_funnel_accepts_custom_stages(valid_rows):
    stages = [
        Stage("favorite", "fav", ("fav",)),
        Stage("checkout", "out", ("cart", "buy")),
    ]
    assert collect_rows(funnel(valid_rows, stages))[1] == (
        2,
        "checkout",
        4,
        "400.0000",
        "400.0000",
    )


def test_ordered_funnel_matches_brute_force(spark):
    rows = make_random_log(seed=9, users=300, rows_per_user=12)
    window_seconds = 3600
    users_by_stage = [set(), set(), set()]
    for user in {row[0] for row in rows}:
        view_times, fav_or_cart_times, buy_times = (
            [row[4] for row in rows if row[0] == user and row[3] in behaviors]
            for behaviors in (["pv"], ["fav", "cart"], ["buy"])
        )
        for view_ts in view_times:
            users_by_stage[0].add(user)
            for fav_or_cart_ts in (
                ts
                for ts in fav_or_cart_times
                if view_ts <= ts <= view_ts + window_seconds
            ):
                users_by_stage[1].add(user)
                users_by_stage[2].update(
                    user
                    for ts in buy_times
                    if fav_or_cart_ts <= ts <= view_ts + window_seconds
                )
    actual = collect_rows(funnels.ordered_funnel(frame(spark, rows), window_seconds))
    assert [row[2] for row in actual] == [len(users) for users in users_by_stage]
    assert 0 < len(users_by_stage[2]) < len(users_by_stage[1]) < len(users_by_stage[0])


def test_long_session_path_is_not_truncated(spark):
    rows = every(20, 3000, user=1, behaviors=("pv", "pv", "cart"))
    expected_path = ">".join(["pv", "cart"] * 1000)
    assert collect_rows(sessions.session_paths(frame(spark, rows))) == [
        (1, 1, expected_path)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop_dir, capsys):
    funnel(clean(tables.behavior_log(spark, shop_dir))).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(user_id,0)" in plan
        and "LessThanOrEqual(timestamp,1514764799)" in plan
    )
    assert (
        "ReadSchema: struct<user_id:bigint,behavior_type:string,timestamp:bigint>"
        in plan
    )
