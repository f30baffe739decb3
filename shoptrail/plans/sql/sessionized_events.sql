-- Each event with its pause and its session's number among all sessions.
SELECT user_id, item_id, category_id, behavior_type, timestamp, timediff, is_new_session,
       session_no::VARCHAR AS session_id
FROM sessionized
