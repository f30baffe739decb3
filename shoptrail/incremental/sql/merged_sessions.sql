-- The sessions of the log and all deliveries taken at once.
WITH merged AS (
    SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS behavior_num
    FROM (
        SELECT *, count(*) FILTER (pause > 1800)
            OVER (PARTITION BY user_id ORDER BY timestamp) AS seq
        FROM (
            SELECT *, timestamp - lag(timestamp)
                OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
            FROM (SELECT DISTINCT user_id, item_id, behavior_type, timestamp FROM delivered_rows)))
    GROUP BY user_id, seq
)
SELECT *, (
    SELECT count(*) FROM sessions s
    WHERE s.user_id = m.user_id AND s.session_start BETWEEN m.session_start AND m.session_end
) AS log_sessions
FROM merged m
