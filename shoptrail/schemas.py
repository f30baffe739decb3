"""Explicit schemas for the event log and related tables. Schema inference is never used."""

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]

# Deduplication key: rows that match on these columns are duplicates, regardless of category.
EVENT_KEY = ["user_id", "item_id", "behavior_type", "timestamp"]

EVENTS = "user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior_type STRING, timestamp BIGINT"
SESSIONIZED_EVENTS = (
    f"{EVENTS}, timediff BIGINT, is_new_session BOOLEAN, session_id STRING"
)
FLAGGED_USERS = "user_id BIGINT, abnormal_sessions BIGINT"
FUNNEL = "stage_order INT, stage STRING, users BIGINT, step_rate_pct STRING, overall_rate_pct STRING"

FEED = f"message_id BIGINT, delivery_no INT, arrived_ts BIGINT, {EVENTS}"
CSV_LINES = "line_id BIGINT, file_name STRING, line STRING"
RUN_RECORDS = (
    "run_id BIGINT, log_id BIGINT, code_version STRING, saved_ts BIGINT, body STRING"
)
EXCLUDED_USERS = "user_id BIGINT, reason STRING, listed_ts BIGINT"
ACCOUNT_REVIEWS = "review_id BIGINT, user_id BIGINT, reviewed_ts BIGINT, is_bot BOOLEAN"
