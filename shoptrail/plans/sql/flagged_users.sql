-- Users with an abnormal session.
SELECT user_id, count(*) AS abnormal_sessions FROM abnormal_sessions GROUP BY ALL
