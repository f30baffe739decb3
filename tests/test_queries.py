"""Compare each named query with its reference SQL on edge-case and empty tables."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.catalog import get_all_queries
from shoptrail.specs import load_spec_sql
from tests.support import assert_matches_sql

QUERIES = get_all_queries()

# Query name to SQL spec name, where the two differ.
SQL_SPEC_NAMES = {
    "run_end_to_end": "final_events",
    "extract_log": "cleaned_rows",
    "transform_log": "transform_figures",
    "save_run_record": "run_counts",
    "dedup_partitions": "deduplicated_events",
    "sessionize_events": "sessionized_events",
    "detect_abnormal_users": "flagged_users",
    "exclude_listed_users": "unlisted_rows",
    "ingest_csv_quarantine": "line_outcomes",
    "export_sorted_log": "user_positions",
    "export_sorted_final_table": "numbered_final_events",
    "compare_final_tables": "final_table_differences",
    "compare_runs": "run_comparison",
    "upsert_feed_events": "merged_events",
    "incremental_sessions": "merged_sessions",
    "incremental_bot_purge": "purge_history",
    "backfill_daily_metrics": "daily_traffic",
    "stream_csv_extract": "accepted_lines",
    "stream_sessions": "feed_sessions",
    "stream_funnel": "feed_funnel",
    "stream_abnormal_alerts": "abnormal_alerts",
    "stream_traffic_windows": "traffic_windows",
    "stream_cart_conversions": "cart_conversions",
    "stream_trending_items": "trending_items",
}

# Queries with no SQL equivalent (tested separately) and their expected row counts on empty tables.
WITHOUT_SQL = {
    "load_final_log": 1,
    "final_table_checks": 9,
    "sample_whole_users": 0,
    "approx_daily_funnel": 0,
    "approx_category_reach": 0,
    "approx_session_quantiles": 0,
    "approx_heavy_hitters": 0,
    "stream_dedup": 0,
    "category_purchase_chance": 0,
    "learn_session_timeout": 1,
    "bot_classifier": 0,
    "user_anomaly_scores": 0,
    "purchase_propensity": 0,
    "user_segments": 0,
    "recommend_items": 0,
    "category_traffic_forecast": 0,
}
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]

UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def load_query_sql(name):
    package = QUERIES[name].__module__.split(".")[1]
    return load_spec_sql(package, SQL_SPEC_NAMES.get(name, name))


def prefetched_results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since each is mostly idle on small tables.

    Yield a future per query name. Each resolves to the physical plans (of all intermediate
    writes and the result) and the result rows.
    """
    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def get_physical_plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    def record_plan_and_write(writer, *args, **kwargs):
        if hasattr(thread_state, "plans"):
            thread_state.plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name):
        thread_state.plans = []
        result_df = QUERIES[name](spark, data_dir)
        return (
            "".join([*thread_state.plans, get_physical_plan(result_df)]),
            result_df.toArrow(),
        )

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    yield from prefetched_results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    yield from prefetched_results(request, spark, empty_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "run_end_to_end",
        "row_reconciliation",
        "purchase_attribution",
        "upsert_feed_events",
        "incremental_sessions",
        "stream_trending_items",
    ],
)
def test_query_matches_sql_on_large_data_code_paths(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, load_query_sql(name)
    )
