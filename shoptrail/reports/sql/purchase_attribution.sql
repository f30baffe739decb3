-- Each purchase and the contacts with the item that led up to it.
SELECT b.user_id, b.item_id, b.timestamp AS buy_ts, count(t.timestamp) AS touches,
       min(t.timestamp) AS first_touch_ts, max(t.timestamp) AS last_touch_ts,
       last(t.behavior_type ORDER BY t.timestamp, t.behavior_rank) AS last_touch,
       max(t.session_no) = b.session_no AS same_session
FROM sessionized b LEFT JOIN (SELECT * FROM sessionized WHERE behavior_type <> 'buy') t
    ON t.user_id = b.user_id AND t.item_id = b.item_id AND t.timestamp <= b.timestamp
WHERE b.behavior_type = 'buy' AND b.item_id IS NOT NULL
GROUP BY b.user_id, b.item_id, b.timestamp, b.session_no
