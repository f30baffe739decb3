-- The sessions of the messages that came on time.
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS behavior_num
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS seq
    FROM (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
        FROM timely_events))
GROUP BY user_id, seq
