"""Tests comparing column expressions and line parsing with pure-Python reference results."""

import datetime
import json
import random
import re

import pytest
from pyspark.sql.functions import col

from shoptrail.functions.clock import floor_to_multiple, local_date, local_hour
from shoptrail.functions.json_values import as_integer, as_number, parse_object
from shoptrail.functions.metrics import format_fixed_point, percentage, round_half_even
from shoptrail.operators.lines import parse_lines
from shoptrail.rules import BEHAVIORS, DEFAULT_RULES, Rules
from tests.datasets import MALFORMED_LINES, make_record_body
from tests.support import frame, sort_rows, collect_rows


def test_percentage_rounding_matches_python(spark):
    pairs = [
        (part, whole)
        for whole in (0, 3, 128, 1600, 80000)
        for part in range(0, 3000, 7)
    ]
    pairs.append((1, 128))
    pct = percentage(col("part"), col("whole"))
    actual_df = frame(spark, pairs, "part BIGINT, whole BIGINT").select(
        "*",
        format_fixed_point(pct, 4).alias("text"),
        round_half_even(pct, 4).alias("number"),
    )
    unrounded = [
        (part, whole, part / whole * 100 if whole else 0.0) for part, whole in pairs
    ]
    assert collect_rows(actual_df) == sort_rows(
        (p, w, f"{x:.4f}", round(x, 4)) for p, w, x in unrounded
    )
    assert (1, 128, "0.7812", 0.7812) in collect_rows(actual_df)


def test_days_start_at_local_midnight(spark):
    ts = col("second")
    actual_df = frame(
        spark, [(1511711999,), (1511712000,), (-1,)], "second BIGINT"
    ).select(
        local_date(ts, DEFAULT_RULES),
        local_hour(ts, DEFAULT_RULES),
        floor_to_multiple(ts, 900),
    )
    assert collect_rows(actual_df) == [
        (datetime.date(1970, 1, 1), 7, -900),
        (datetime.date(2017, 11, 26), 23, 1511711100),
        (datetime.date(2017, 11, 27), 0, 1511712000),
    ]


def test_json_parsing_is_strict(spark):
    # Synthetic cases: (text, is a single JSON object, n as a number, n as an integer).
    cases = [
        (' {"n": 3, "extra": [1]}\n', True, 3.0, 3),
        ('{"n": 2.5e1}', True, 25.0, None),
        ('{"n": 9223372036854775808}', True, 2.0**63, None),
        ('{"n": "3"}', True, None, None),
        ('{"n": true}', True, None, None),
        ('{"n": 1, "n": 2}', True, 2.0, 2),
        ('{"a": 1, "a": 2, "part": "n/a", "n": 5}', True, 5.0, 5),
        ('{"n": 2},"part":{"m": 5}', False, None, None),
        ('{"n": 3},"complete":true} junk', False, None, None),
        ('{"n": 3},""] junk', False, None, None),
        ('{"n": 3},{}', False, None, None),
        ('{"n": 1} trailing', False, None, None),
        ('{"n": 1}}', False, None, None),
        ('{"n": NaN}', False, None, None),
        ('{"n": 01}', False, None, None),
        ('[{"n": 1}]', False, None, None),
    ]
    parsed = parse_object(col("text"), "STRUCT<n: VARIANT, part: STRUCT<m: VARIANT>>")
    actual_df = frame(spark, cases, "text STRING").select(
        "text", parsed.isNotNull(), as_number(parsed["n"]), as_integer(parsed["n"])
    )
    assert collect_rows(actual_df) == sort_rows(cases)


def test_json_validation_matches_python_on_mutated_records(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Simulate corruption by replacing a few characters of a valid record.
    rng = random.Random(0)
    valid_body = make_record_body([1, 2.5, 3, 4e-9, 5, 16])
    bodies = []
    mutations = [
        *"{}[]\",:\\-.e0 \t\n\0/'",
        "",
        "NaN",
        "Infinity",
        "null",
        "},{",
        '"load":1,',
    ]
    for _ in range(3000):
        pos = rng.randrange(len(valid_body) + 1)
        bodies.append(
            valid_body[:pos]
            + rng.choice(mutations)
            + valid_body[pos + rng.randrange(3) :]
        )
    parsed = parse_object(col("text"), "STRUCT<load: STRUCT<row_count: VARIANT>>")
    actual_df = frame(spark, list(zip(bodies)), "text STRING").select(
        "text", parsed.isNotNull()
    )
    assert set(collect_rows(actual_df)) == {
        (body, is_json_object(body)) for body in bodies
    }


def reference_parse(line):
    fields = [
        re.sub(r'(?s)\A"(.*)"\Z', r"\1", field) or None for field in line.split(",")
    ]
    numeric_fields = [
        field for index, field in enumerate(fields) if index != 3 and field
    ]
    if len(fields) != 5 or not all(
        re.fullmatch("[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63
        for field in numeric_fields
    ):
        return (None,) * 5 + ("malformed" if line else "empty",)
    row = [
        field and (field if index == 3 else int(field))
        for index, field in enumerate(fields)
    ]
    in_range = DEFAULT_RULES.ts_min <= (row[4] or 0) <= DEFAULT_RULES.ts_max
    return (
        *row,
        (
            "valid"
            if (row[0] or 0) > 0 and row[3] in BEHAVIORS and in_range
            else "invalid"
        ),
    )


def test_malformed_line_parsing_matches_reference_parser(spark):
    lines_df = frame(spark, [(line,) for line in MALFORMED_LINES], "line STRING")
    expected = sort_rows((line, *reference_parse(line)) for line in MALFORMED_LINES)
    assert collect_rows(parse_lines(lines_df)) == expected
    assert {row[-1] for row in expected} == {"empty", "malformed", "invalid", "valid"}


@pytest.mark.parametrize(
    "settings", [{"gap": 0}, {"ts_min": 2, "ts_max": 1}, {"behaviors": ()}]
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_eight_hour_session_implies_at_least_eighteen_events():
    assert Rules(min_events=18).duration_implies_events
    assert not Rules(min_events=19).duration_implies_events
