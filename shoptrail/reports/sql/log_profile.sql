-- Nulls, distinct values, the commonest value's rows and the range of each column.
WITH cells (column_name, value, size) AS (
    SELECT 'user_id', user_id::VARCHAR, user_id FROM behavior_log
    UNION ALL SELECT 'item_id', item_id::VARCHAR, item_id FROM behavior_log
    UNION ALL SELECT 'category_id', category_id::VARCHAR, category_id FROM behavior_log
    UNION ALL SELECT 'behavior_type', behavior_type, length(behavior_type) FROM behavior_log
    UNION ALL SELECT 'timestamp', timestamp::VARCHAR, timestamp FROM behavior_log
)
SELECT column_name,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       min(size) AS min_value, max(size) AS max_value
FROM unnest(['user_id', 'item_id', 'category_id', 'behavior_type', 'timestamp']) AS c (column_name)
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY ALL
