-- Each hour's ten items with the most users who are not excluded.
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY users DESC, item_id)::INT AS item_rank,
       item_id, users
FROM (
    SELECT timestamp // 3600 * 3600 AS hour_start, item_id, count(DISTINCT user_id) AS users
    FROM timely_events ANTI JOIN excluded_users USING (user_id)
    WHERE item_id IS NOT NULL GROUP BY ALL)
QUALIFY item_rank <= 10
