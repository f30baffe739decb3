-- Each delivery's early, late and repeated messages.
WITH marked AS (
    SELECT message_id, arrived_ts - timestamp AS delay,
           row_number() OVER (
               PARTITION BY user_id, item_id, behavior_type, timestamp ORDER BY message_id) > 1
           OR EXISTS (
               SELECT 1 FROM behavior_log l
               WHERE l.user_id = m.user_id AND l.item_id IS NOT DISTINCT FROM m.item_id
                 AND l.behavior_type = m.behavior_type AND l.timestamp = m.timestamp) AS repeated
    FROM valid_messages m
)
SELECT delivery_no, count(*) AS messages, count(delay) AS valid_messages,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_delay, count(*) FILTER (repeated) AS repeats
FROM behavior_feed LEFT JOIN marked USING (message_id) GROUP BY ALL
