"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import hll_sketch_estimate

from shoptrail.reports import estimates, queries
from tests.support import collect_rows, sql_rows


@pytest.fixture(params=["awkward_dir", "shop_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_daily_funnel(spark, data_dir):
    exact_sql = """
        SELECT event_date, stage, count(*), count(DISTINCT user_id)
        FROM dated_rows JOIN stages ON list_contains(behaviors, behavior_type) GROUP BY ALL"""
    actual_df = queries.approx_daily_funnel(spark, data_dir)
    assert_close_counts(collect_rows(actual_df), sql_rows(data_dir, exact_sql))


def test_weekly_reach_counts_returning_user_once(spark, data_dir):
    exact_sql = """
        SELECT category_id, date_trunc('week', event_date)::DATE,
               count(DISTINCT event_date), count(DISTINCT user_id)
        FROM dated_rows WHERE category_id IS NOT NULL GROUP BY ALL"""
    actual_df = queries.approx_category_reach(spark, data_dir)
    assert_close_counts(collect_rows(actual_df), sql_rows(data_dir, exact_sql))


@pytest.mark.parametrize("splits", [6, 24])
def test_final_sketch_merge_is_bounded_as_input_partitions_grow(
    spark, monkeypatch, splits
):
    monkeypatch.setattr(estimates, "MERGE_LANES", 3)
    df = spark.range(0, 2400, 1, splits).selectExpr("id AS user_id", "id % 2 AS day")
    merged_df = estimates.build_audience_sketches(df, ["day"]).select(
        "rows", hll_sketch_estimate("audience")
    )
    assert_close_counts(merged_df.collect(), [(1200, 1200)] * 2)

    node = merged_df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    assert node.metrics().apply("shuffleRecordsWritten").value() <= 2 * 3


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    source_tables = dict(
        session_duration="sessions", behavior_num="sessions", timediff="sessionized"
    )
    values = {
        name: np.ravel(
            sql_rows(data_dir, f"SELECT {name} FROM {table} WHERE {name} IS NOT NULL")
        )
        for name, table in source_tables.items()
    }
    quantiles = collect_rows(queries.approx_session_quantiles(spark, data_dir))
    assert len(quantiles) == 15
    for measure, percentile, estimate in quantiles:
        assert estimate in values[measure]
        assert np.mean(values[measure] < estimate) * 100 <= percentile + 0.5
        assert np.mean(values[measure] <= estimate) * 100 >= percentile - 0.5


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    [(total,)] = sql_rows(data_dir, "SELECT count(*) FROM valid_rows")
    counts_sql = """
        SELECT name, id, count(*)
        FROM valid_rows UNPIVOT (id FOR name IN (user_id, item_id, category_id)) GROUP BY ALL"""
    exact_counts = {
        (name, value): count for name, value, count in sql_rows(data_dir, counts_sql)
    }
    approx_counts = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    assert {key for key, count in exact_counts.items() if count > total / 500} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= total / 1000 >= abs(estimate - exact_counts[key])
