-- The counts that the transform stage reports.
SELECT (SELECT count(*) FROM valid_rows) AS rows_before,
       count(*) AS rows_after,
       (SELECT count(*) FROM valid_rows) - count(*) AS dup_count,
       count(DISTINCT session_no) AS session_count,
       count(DISTINCT user_id) FILTER (behavior_type = 'pv') AS pv_count,
       count(DISTINCT user_id) FILTER (behavior_type IN ('fav', 'cart')) AS fav_cart_count,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buy_count,
       count(DISTINCT user_id) FILTER (flagged) AS abnormal_user_count,
       count(DISTINCT user_id) AS global_users,
       printf('%.4f', coalesce(abnormal_user_count / nullif(global_users, 0) * 100, 0))::DOUBLE
           AS abnormal_ratio
FROM (SELECT *, user_id IN (SELECT user_id FROM abnormal_sessions) AS flagged FROM sessionized)
