-- Each user's and behavior's active seconds.
SELECT *, count(*) FILTER (is_new_session)
    OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS session_seq
FROM (
    SELECT user_id, behavior_type, timestamp, count(*) AS events,
           lag(timestamp) OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS prev_ts,
           timestamp - prev_ts AS timediff, coalesce(timediff > 1800, true) AS is_new_session
    FROM log_events GROUP BY user_id, behavior_type, timestamp)
