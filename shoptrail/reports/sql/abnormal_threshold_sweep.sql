-- What each of twelve settings of the bot rule removes.
WITH gaps AS (SELECT unnest([900, 1800, 7200]) AS gap),
settings AS (
    SELECT *
    FROM gaps, unnest([14400, 28800]) AS d (max_duration), unnest([10, 30]) AS e (min_events)
),
cut AS (
    SELECT gap, user_id, behavior_type, seq, count(*) AS n,
           max(timestamp) - min(timestamp) AS duration
    FROM (
        SELECT *, count(*) FILTER (pause > gap)
            OVER (PARTITION BY gap, user_id, behavior_type ORDER BY timestamp) AS seq
        FROM gaps, (
            SELECT *, timestamp - lag(timestamp)
                OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS pause
            FROM log_events))
    GROUP BY ALL
),
caught AS (
    SELECT gap, max_duration, min_events, user_id, count(*) AS abnormal
    FROM settings JOIN cut USING (gap) WHERE duration > max_duration AND n >= min_events
    GROUP BY ALL
)
SELECT gap, max_duration, min_events, coalesce(sum(abnormal), 0)::BIGINT AS abnormal_sessions,
       count(user_id) AS flagged_users, coalesce(sum(user_events), 0)::BIGINT AS removed_events
FROM settings
LEFT JOIN caught USING (gap, max_duration, min_events)
LEFT JOIN (SELECT user_id, count(*) AS user_events FROM log_events GROUP BY ALL) USING (user_id)
GROUP BY ALL
