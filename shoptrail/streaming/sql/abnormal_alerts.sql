-- The first moment at which each user's and behavior's sessions become abnormal.
WITH numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS seq
    FROM (
        SELECT *, timestamp - lag(timestamp)
            OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS pause
        FROM (SELECT DISTINCT user_id, item_id, behavior_type, timestamp FROM valid_messages))
)
SELECT user_id, behavior_type, min(started) AS session_start, min(timestamp) AS crossed_ts
FROM (
    SELECT *, min(timestamp) OVER visit AS started, count(*) OVER visit AS so_far FROM numbered
    WINDOW visit AS (PARTITION BY user_id, behavior_type, seq ORDER BY timestamp))
WHERE timestamp - started > 28800 AND so_far >= 10 GROUP BY ALL
