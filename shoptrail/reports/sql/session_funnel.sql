-- Sessions by the stages they contain.
SELECT has_pv, has_fav_cart, has_buy, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER () * 100 AS share_pct, avg(duration) AS mean_duration
FROM (
    SELECT user_id, session_no, max(timestamp) - min(timestamp) AS duration,
           bool_or(behavior_type = 'pv') AS has_pv,
           bool_or(behavior_type IN ('fav', 'cart')) AS has_fav_cart,
           bool_or(behavior_type = 'buy') AS has_buy
    FROM sessionized GROUP BY ALL)
GROUP BY has_pv, has_fav_cart, has_buy
