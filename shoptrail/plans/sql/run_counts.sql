-- The counts in the record of a whole run.
SELECT 'v2' AS version,
       (SELECT count(*) FROM behavior_log) AS raw_rows,
       (SELECT count(*) FROM valid_rows) AS valid_rows,
       (SELECT count(*) FROM behavior_log) - (SELECT count(*) FROM valid_rows) AS filtered_rows,
       (SELECT count(*) FROM log_events) AS rows_after,
       (SELECT count(*) FROM valid_rows) - (SELECT count(*) FROM log_events) AS dup_count,
       (SELECT count(*) FROM sessions) AS session_count,
       (SELECT count(DISTINCT user_id) FROM abnormal_sessions) AS abnormal_user_count,
       (SELECT count(DISTINCT user_id) FROM log_events) AS global_users,
       (SELECT count(*) FROM bot_free) AS row_count
