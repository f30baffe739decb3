-- Users connected by sharing at least three identical actions.
WITH RECURSIVE links AS (
    SELECT a.user_id, b.user_id AS partner
    FROM log_events a JOIN log_events b USING (item_id, behavior_type, timestamp)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
),
reach (user_id, member) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT reach.user_id, partner FROM reach JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS ring_id, count(DISTINCT member) AS ring_size,
       (SELECT count(*) FROM links WHERE links.user_id = reach.user_id) AS links
FROM reach GROUP BY user_id
