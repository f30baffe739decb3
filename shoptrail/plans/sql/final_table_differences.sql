-- The keys under which the two final tables hold different rows.
WITH sides AS (
    SELECT user_id, item_id, behavior_type, timestamp, side, count(*) AS n,
           list_sort(list(to_json([category_id::VARCHAR, timediff::VARCHAR,
                                   is_new_session::VARCHAR, session_id])::VARCHAR)) AS whole,
           [list_sort(list(DISTINCT coalesce('=' || category_id, ''))),
            list_sort(list(DISTINCT coalesce('=' || timediff, ''))),
            list_sort(list(DISTINCT coalesce('=' || is_new_session, ''))),
            list_sort(list(DISTINCT coalesce('=' || session_id, '')))] AS seen
    FROM (SELECT *, 1 AS side FROM final_table_v1 UNION ALL SELECT *, 2 FROM final_table_v2)
    GROUP BY user_id, item_id, behavior_type, timestamp, side
),
keys AS (
    SELECT user_id, item_id, behavior_type, timestamp,
           max(if(side = 1, n, 0)) AS v1_rows, max(if(side = 2, n, 0)) AS v2_rows,
           min(seen) AS a, max(seen) AS b
    FROM sides GROUP BY ALL HAVING count(*) = 1 OR count(DISTINCT whole) = 2
)
SELECT user_id, item_id, behavior_type, timestamp,
       CASE WHEN v2_rows = 0 THEN 'missing' WHEN v1_rows = 0 THEN 'extra' ELSE 'changed' END
           AS status,
       v1_rows, v2_rows,
       if(status = 'changed', concat_ws(',',
           if(a[1] <> b[1], 'category_id', NULL), if(a[2] <> b[2], 'timediff', NULL),
           if(a[3] <> b[3], 'is_new_session', NULL), if(a[4] <> b[4], 'session_id', NULL)), NULL)
           AS changed_columns
FROM keys
