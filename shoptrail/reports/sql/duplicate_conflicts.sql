-- Repeated events and the categories their copies name.
SELECT user_id, item_id, behavior_type, timestamp, count(*) AS copies,
       count(DISTINCT category_id) AS categories,
       min(category_id) AS min_category_id, max(category_id) AS max_category_id,
       count(DISTINCT coalesce(category_id::VARCHAR, 'none')) > 1 AS conflict
FROM valid_rows GROUP BY ALL HAVING copies > 1
