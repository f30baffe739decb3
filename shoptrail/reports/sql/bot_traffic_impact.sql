-- Each stage with and without flagged users.
WITH counted AS (
    SELECT stage, count(user_id) AS events_all, count(DISTINCT user_id) AS users_all,
           count(user_id) FILTER (kept) AS events_kept,
           count(DISTINCT user_id) FILTER (kept) AS users_kept
    FROM stages LEFT JOIN (
        SELECT *, user_id NOT IN (SELECT user_id FROM abnormal_sessions) AS kept FROM log_events
    ) ON list_contains(behaviors, behavior_type)
    GROUP BY ALL
)
SELECT c.*, coalesce(c.users_all / nullif(v.users_all, 0) * 100, 0) AS rate_all_pct,
       coalesce(c.users_kept / nullif(v.users_kept, 0) * 100, 0) AS rate_kept_pct
FROM counted c JOIN counted v ON v.stage = 'view'
