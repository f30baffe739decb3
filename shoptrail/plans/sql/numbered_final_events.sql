-- The sessionized events of unflagged users, numbered by user and time.
SELECT row_number() OVER (ORDER BY user_id, timestamp, behavior_type, item_id NULLS FIRST)
           AS row_no,
       user_id, item_id, category_id, behavior_type, timestamp, timediff, is_new_session,
       session_no::VARCHAR AS session_id
FROM bot_free
