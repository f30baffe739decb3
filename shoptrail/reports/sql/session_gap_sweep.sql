-- Sessions under each of five timeouts.
WITH gaps AS (SELECT unnest([300, 900, 1800, 3600, 7200]) AS gap),
cut AS (
    SELECT gap, user_id, seq, count(*) AS n, max(timestamp) - min(timestamp) AS duration
    FROM (
        SELECT *, count(*) FILTER (timediff > gap)
            OVER (PARTITION BY gap, user_id ORDER BY timestamp) AS seq
        FROM paused_events, gaps)
    GROUP BY ALL
)
SELECT gap, count(n) AS session_count, count(*) FILTER (n = 1) AS single_event_sessions,
       avg(n) AS mean_events, avg(duration) AS mean_duration, max(duration) AS max_duration
FROM gaps LEFT JOIN cut USING (gap) GROUP BY ALL
