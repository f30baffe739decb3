-- What each delivery does to the bot-free table, with flags worked out afresh every time.
WITH deliveries AS (SELECT 0 AS delivery_no UNION SELECT delivery_no FROM behavior_feed),
known AS (
    SELECT user_id, item_id, behavior_type, timestamp, min(delivery_no) AS since
    FROM delivered_rows GROUP BY ALL
),
long_sessions AS (
    SELECT delivery_no, user_id FROM (
        SELECT *, count(*) FILTER (pause > 1800)
            OVER (PARTITION BY delivery_no, user_id, behavior_type ORDER BY timestamp) AS seq
        FROM (
            SELECT *, timestamp - lag(timestamp)
                OVER (PARTITION BY delivery_no, user_id, behavior_type ORDER BY timestamp) AS pause
            FROM known JOIN deliveries ON since <= delivery_no))
    GROUP BY delivery_no, user_id, behavior_type, seq
    HAVING max(timestamp) - min(timestamp) > 28800 AND count(*) >= 10
),
flags AS (SELECT user_id, min(delivery_no) AS flagged_by FROM long_sessions GROUP BY ALL)
SELECT delivery_no,
       count(DISTINCT user_id) FILTER (flagged_by = delivery_no) AS newly_flagged,
       count(since) FILTER (flagged_by = delivery_no AND since < delivery_no) AS purged_rows,
       count(since) FILTER (coalesce(flagged_by > delivery_no, true) AND since = delivery_no)
           AS added_rows,
       count(since) FILTER (coalesce(flagged_by > delivery_no, true)) AS final_rows
FROM deliveries LEFT JOIN known ON since <= delivery_no LEFT JOIN flags USING (user_id)
WHERE delivery_no > 0 GROUP BY ALL
