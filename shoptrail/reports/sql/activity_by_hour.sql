-- Unflagged users' events in each hour of the week.
SELECT (week_hour // 24 + 1)::INT AS day_of_week, (week_hour % 24)::INT AS hour_of_day,
       count(*) FILTER (behavior_type = 'pv') AS pv_events,
       count(*) FILTER (behavior_type = 'fav') AS fav_events,
       count(*) FILTER (behavior_type = 'cart') AS cart_events,
       count(*) FILTER (behavior_type = 'buy') AS buy_events,
       count(DISTINCT user_id) AS users
FROM range(168) AS week (week_hour)
LEFT JOIN bot_free ON week_hour = (isodow(event_date) - 1) * 24 + (timestamp // 3600 + 8) % 24
GROUP BY ALL
