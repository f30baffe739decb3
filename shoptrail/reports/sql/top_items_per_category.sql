-- The ten items with most buyers in each category.
SELECT category_id,
       row_number() OVER (
           PARTITION BY category_id ORDER BY buyers DESC, viewers DESC, item_id)::INT AS item_rank,
       item_id, buyers, viewers
FROM (
    SELECT category_id, item_id, count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buyers,
           count(DISTINCT user_id) FILTER (behavior_type = 'pv') AS viewers
    FROM valid_rows WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
QUALIFY item_rank <= 10
