-- Users who are abnormal with all behaviors together.
SELECT user_id, max(session_duration) AS longest_overall,
       (SELECT max(session_duration) FROM behavior_sessions b WHERE b.user_id = s.user_id)
           AS longest_one_behavior,
       user_id IN (SELECT user_id FROM abnormal_sessions) AS flagged_per_behavior
FROM sessions s GROUP BY user_id
HAVING bool_or(session_duration > 28800 AND behavior_num >= 10)
