-- Purchases within half an hour of a cart addition of the same item.
SELECT user_id, item_id, c.timestamp AS cart_ts, b.timestamp AS buy_ts,
       b.timestamp - c.timestamp AS seconds_to_buy
FROM timely_events c JOIN timely_events b USING (user_id, item_id)
WHERE c.behavior_type = 'cart' AND b.behavior_type = 'buy' AND seconds_to_buy BETWEEN 0 AND 1800
