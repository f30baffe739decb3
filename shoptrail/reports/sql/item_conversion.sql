-- Each item's traffic and conversion.
SELECT item_id,
       count(*) FILTER (behavior_type = 'pv') AS pv_events,
       count(*) FILTER (behavior_type = 'fav') AS fav_events,
       count(*) FILTER (behavior_type = 'cart') AS cart_events,
       count(*) FILTER (behavior_type = 'buy') AS buy_events,
       count(DISTINCT user_id) FILTER (behavior_type = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buyers,
       count(DISTINCT user_id) FILTER (purchases >= 2) AS repeat_buyers,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy' AND timestamp >= first_view)
           AS converted_viewers,
       coalesce(converted_viewers / nullif(viewers, 0) * 100, 0) AS conversion_pct
FROM (
    SELECT *, count(*) FILTER (behavior_type = 'buy') OVER pair AS purchases,
           min(timestamp) FILTER (behavior_type = 'pv') OVER pair AS first_view
    FROM log_events WHERE item_id IS NOT NULL WINDOW pair AS (PARTITION BY user_id, item_id))
GROUP BY item_id
