-- Unflagged users' sessions by the day they start.
SELECT event_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (n = 1) AS bounces, count(*) FILTER (bought) AS buying_sessions,
       avg(n) AS mean_events, median(duration)::DOUBLE AS median_duration
FROM (
    SELECT user_id, session_no, min(event_date) AS event_date, count(*) AS n,
           bool_or(behavior_type = 'buy') AS bought, max(timestamp) - min(timestamp) AS duration
    FROM bot_free GROUP BY ALL)
GROUP BY ALL
