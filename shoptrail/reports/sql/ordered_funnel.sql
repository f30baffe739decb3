-- Users with a view, then a save, then a purchase, all within a day of the view.
WITH chains AS (
    SELECT v.user_id, s.timestamp AS saved, b.timestamp AS bought
    FROM (SELECT * FROM valid_rows WHERE behavior_type = 'pv') v
    LEFT JOIN (SELECT * FROM valid_rows WHERE behavior_type IN ('fav', 'cart')) s
        ON s.user_id = v.user_id AND s.timestamp BETWEEN v.timestamp AND v.timestamp + 86400
    LEFT JOIN (SELECT * FROM valid_rows WHERE behavior_type = 'buy') b
        ON b.user_id = v.user_id AND b.timestamp BETWEEN s.timestamp AND v.timestamp + 86400
)
SELECT 1 AS stage_order, 'view' AS stage, count(DISTINCT user_id) AS users FROM chains
UNION ALL SELECT 2, 'fav_or_cart', count(DISTINCT user_id) FROM chains WHERE saved IS NOT NULL
UNION ALL SELECT 3, 'buy', count(DISTINCT user_id) FROM chains WHERE bought IS NOT NULL
