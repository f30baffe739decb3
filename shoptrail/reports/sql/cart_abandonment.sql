-- Each cart addition and the next purchase of the item.
SELECT c.user_id, c.item_id, c.timestamp AS cart_ts, min(b.timestamp) AS buy_ts,
       buy_ts - cart_ts AS seconds_to_buy, buy_ts IS NULL AS abandoned
FROM log_events c LEFT JOIN (SELECT * FROM log_events WHERE behavior_type = 'buy') b
    ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.timestamp >= c.timestamp
WHERE c.behavior_type = 'cart' AND c.item_id IS NOT NULL
GROUP BY c.user_id, c.item_id, c.timestamp
