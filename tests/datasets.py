"""Test datasets. All data is synthetic, and malformed records are intentional."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail import schemas
from shoptrail.rules import BEHAVIORS
from tests.support import arrow_table

T = 1511600000
INT64_MAX = 2**63 - 1

TABLE_SCHEMAS = {
    "behavior_log": schemas.EVENTS,
    "behavior_feed": schemas.FEED,
    "csv_lines": schemas.CSV_LINES,
    "run_records": schemas.RUN_RECORDS,
    "excluded_users": schemas.EXCLUDED_USERS,
    "account_reviews": schemas.ACCOUNT_REVIEWS,
    "final_table_v1": schemas.SESSIONIZED_EVENTS,
    "final_table_v2": schemas.SESSIONIZED_EVENTS,
}


def every(interval_seconds, count, user, behaviors=("pv",), start=T):
    """Generate ``count`` events for one user at a fixed interval, cycling through ``behaviors``."""
    return [
        (
            user,
            user * 10,
            user * 100,
            behaviors[i % len(behaviors)],
            start + interval_seconds * i,
        )
        for i in range(count)
    ]


BOUNDARY_LOG = [
    # An exact duplicate, a duplicate with another category, and another behavior in the same second.
    (1, 10, 100, "pv", T),
    (1, 10, 100, "pv", T),
    (1, 10, 101, "pv", T),
    (1, 10, 100, "cart", T),
    # Gaps of exactly the session timeout and of one second more.
    (1, 11, 100, "pv", T + 1800),
    (1, 11, 100, "buy", T + 3601),
    # A buyer with no page views.
    (2, 20, 200, "buy", T),
    # Just inside and just outside each bound of the valid time range.
    (3, 30, 300, "pv", 1483199999),
    (3, 30, 300, "pv", 1483200000),
    (3, 30, 300, "fav", 1514764799),
    (3, 30, 300, "fav", 1514764800),
    # Each row violates one validation rule.
    (0, 40, 400, "pv", T),
    (-1, 40, 400, "pv", T),
    (None, 40, 400, "pv", T),
    (4, 40, 400, "PV", T),
    (4, 40, 400, None, T),
    (4, 40, 400, "pv", None),
    # Null item IDs are valid and compare equal during deduplication.
    (4, None, None, "pv", T),
    (4, None, None, "pv", T),
    # Sessions of exactly eight hours, one second more, and longer but with alternating behaviors.
    *every(1800, 17, user=5),
    *every(1800, 17, user=6),
    (6, 60, 600, "pv", T + 28801),
    (6, 60, 600, "buy", T + 100000),
    *every(1800, 18, user=7, behaviors=("pv", "cart")),
]

MALFORMED_LINES = [
    "",
    " ",
    ",,,,",
    "user_id,item_id,category_id,behavior_type,timestamp",
    f"1,2,3,pv,{T}",
    f'"1","2","3","pv","{T}"',
    f'+1,-2,"",buy,000000000000000000000{T}',
    f'1,2,3,""pv"",{T}',
    f'1,2,3,",{T}',
    f'1,2,3,"",{T}',
    f'1,2,3,"p,v",{T}',
    f'"1,2,3,pv,{T}',
    f"1, 2,3,pv,{T}",
    f"1,2,3, pv,{T}",
    f"1,2,3,pv,{T},",
    f"1,2,3,pv,{T}.0",
    f"1,2,3,pv,{T}\N{LINE SEPARATOR}",
    f"1,\N{ARABIC-INDIC DIGIT TWO},3,pv,{T}",
    f"1,-,3,pv,{T}",
    f"{INT64_MAX},{-INT64_MAX - 1},3,fav,{T}",
    f"{INT64_MAX + 1},2,3,fav,{T}",
    f"1,2,3,pv,{T}" * 1000,
]


def make_record_body(durations, **overrides):
    """Build a JSON run record from the extract, dedup, session, abnormal, load and total seconds."""
    extract, dedup, session, abnormal, load, total = durations
    record = {
        "pipeline_date": "2017-12-04",
        "extract": {
            "raw_rows": 10,
            "valid_rows": 9,
            "filtered_rows": 1,
            "partitions": {"pv": {"rows": 7}, "buy": {"rows": 2}},
            "elapsed": extract,
        },
        "transform": {
            "dedup": {"rows_before": 9, "rows_after": 8, "elapsed": dedup},
            "session": {"total_rows": 8, "elapsed": session},
            "abnormal": {"abnormal_user_count": 0, "elapsed": abnormal},
        },
        "load": {"row_count": 8, "file_size_mb": 0.5, "elapsed": load},
        "total_elapsed_seconds": total,
    }
    return json.dumps(record | overrides, indent=2)


_VALID_BODY = make_record_body([1, 2, 3, 4, 5, 16])
MALFORMED_BODIES = [
    *(
        "",
        " \n",
        "null",
        "7",
        "{}",
        f"[{_VALID_BODY}]",
        _VALID_BODY[:-1],
        _VALID_BODY + "}",
        _VALID_BODY + _VALID_BODY,
    ),
    "{'total_elapsed_seconds': 1}",
    make_record_body(["1.5", None, True, [1], {"s": 1}, "NaN"]),
    make_record_body([0, -1, 1e-3, 2e3, 5, 0.0]),
    make_record_body([1] * 6, load="lost", pipeline_date=None),
    make_record_body(
        [1] * 6, load={"row_count": 8.5}, extract={"valid_rows": 0, "partitions": {}}
    ),
    make_record_body(
        [1] * 6, extract={"valid_rows": 7, "partitions": {"pv": {"rows": 7}, "fav": {}}}
    ),
    make_record_body(
        [1] * 6,
        extract={"raw_rows": 1, "valid_rows": INT64_MAX, "filtered_rows": INT64_MAX},
    ),
]


def make_random_log(seed, users=12, rows_per_user=60, first_user=100):
    """Generate valid rows that often hit the rules' thresholds, with ties, duplicates and nulls."""
    rng = random.Random(seed)
    gap_distributions = [
        [0, 0, 1, 59, 60, 300, 301, 1799, 1800, 1801, 3599, 3600, 7201, 43200, 86400],
        [0, 1, 900, *[1800] * 40, 1801],
    ]
    rows = []
    for user in range(first_user, first_user + users):
        event_ts = T + rng.randrange(90000)
        gaps = rng.choice(gap_distributions)
        behaviors = rng.choice([BEHAVIORS, BEHAVIORS, ["pv"]])
        for _ in range(rows_per_user):
            event_ts += rng.choice(gaps)
            item = rng.choice([None, -1, 1, 2, 3, 4])
            category = rng.choice([None, 1, 2, 3])
            rows.append((user, item, category, rng.choice(behaviors), event_ts))
    sampled_rows = rng.sample(rows, users * 4)
    duplicates = [
        (*row[:2], rng.choice([None, 0, row[2]]), *row[3:]) for row in sampled_rows
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def make_feed(rows, seed):
    """Convert rows to early, on-time and late feed messages, sorted by arrival time."""
    rng = random.Random(seed)
    delays = [*[0, 5] * 4, -3600, 3600, -3601, 3601, 90000]
    arrivals = [((row[4] or T) + rng.choice(delays), row) for row in rows]
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        (i - len(rows), 1 + 4 * i // len(rows), arrived_ts, *row)
        for i, (arrived_ts, row) in enumerate(arrivals)
    ]


def make_edge_case_rows():
    """Build rows per table that cover thresholds, extreme values, nulls and skew."""
    rng = random.Random(0)
    random_rows = make_random_log(seed=1, users=20)
    weighted_behaviors = ["pv"] * 9 + ["cart", "buy"]
    hot_user_rows = [
        (
            99,
            rng.randrange(400),
            rng.randrange(4),
            rng.choice(weighted_behaviors),
            T + i // 2,
        )
        for i in range(3000)
    ]
    extreme_rows = [
        (INT64_MAX, INT64_MAX, -INT64_MAX - 1, behavior, T) for behavior in BEHAVIORS
    ]
    extreme_rows += [
        (INT64_MAX - 1, 0, 0, "pv", T),
        (8, 1, 1, "pv", INT64_MAX),
        (None,) * 5,
    ]
    extreme_rows += [
        (8, 1, 1, text, T) for text in ("", " pv", 'p,"v', '"pv"', "pv\\", "\U0001f6d2")
    ]
    # These extend user 5's session past the duration limit and merge user 1's two sessions.
    late_rows = [
        (5, 50, 500, "pv", T + 28801),
        (1, 11, 100, "pv", T + 2700),
        (4, None, 7, "pv", T),
    ]
    bodies = [(body, version) for body in MALFORMED_BODIES for version in ("v1", "v2")]
    return {
        "behavior_log": BOUNDARY_LOG
        + random_rows[:1150]
        + hot_user_rows
        + hot_user_rows[:1] * 800
        + extreme_rows,
        "behavior_feed": make_feed(
            random_rows[1000:] + make_random_log(2, first_user=200) + late_rows, seed=3
        ),
        "csv_lines": [
            (-i, f"bad_{i % 2}.csv", line) for i, line in enumerate(MALFORMED_LINES, 1)
        ],
        "run_records": [
            (-i, -(i // 4), version, T + i % 3, body)
            for i, (body, version) in enumerate(bodies, 4)
        ],
        "excluded_users": [
            (None, None, None),
            (1, "staff", T),
            (1, "staff", T),
            (200, None, None),
        ],
        "account_reviews": [
            (-1, 6, T, True),
            (-2, 6, 1513300000, None),
            (-3, 9, T, False),
        ],
    }


def write_tables(
    data_dir: Path, rows_by_table: dict, on_top_of: Path | None = None
) -> None:
    """Write all the tables, optionally prepending the rows of the dataset in ``on_top_of``."""
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(rows_by_table.get(name, []), schema)
        if on_top_of:
            base_table = pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, data_dir / f"{name}.parquet")
