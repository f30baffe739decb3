-- The funnel of each category.
SELECT category_id,
       count(DISTINCT user_id) FILTER (behavior_type = 'pv') AS pv_users,
       count(DISTINCT user_id) FILTER (behavior_type IN ('fav', 'cart')) AS fav_cart_users,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buy_users,
       coalesce(fav_cart_users / nullif(pv_users, 0) * 100, 0) AS save_rate_pct,
       coalesce(buy_users / nullif(fav_cart_users, 0) * 100, 0) AS buy_rate_pct,
       coalesce(buy_users / nullif(pv_users, 0) * 100, 0) AS overall_rate_pct
FROM dated_rows GROUP BY category_id
