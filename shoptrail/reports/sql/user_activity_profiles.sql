-- One profile per user.
SELECT user_id,
       count(*) FILTER (behavior_type = 'pv') AS pv_events,
       count(*) FILTER (behavior_type = 'fav') AS fav_events,
       count(*) FILTER (behavior_type = 'cart') AS cart_events,
       count(*) FILTER (behavior_type = 'buy') AS buy_events,
       count(DISTINCT item_id) AS distinct_items, count(DISTINCT event_date) AS active_days,
       max(session_seq) AS sessions, max(session_duration) AS longest_session,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM sessionized JOIN sessions USING (user_id, session_seq) GROUP BY ALL
