-- The sessionized events of unflagged users.
SELECT user_id, item_id, category_id, behavior_type, timestamp, timediff, is_new_session,
       session_no::VARCHAR AS session_id
FROM bot_free
