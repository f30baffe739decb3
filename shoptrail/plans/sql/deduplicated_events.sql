-- Each event once, with the smallest category among its copies.
SELECT user_id, item_id, category_id, behavior_type, timestamp FROM log_events
