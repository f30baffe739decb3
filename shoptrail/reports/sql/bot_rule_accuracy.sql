-- Users and events by the latest decided verdict and by the rule's decision.
WITH judged AS (
    SELECT n, user_id IN (SELECT user_id FROM abnormal_sessions) AS flagged,
           CASE is_bot WHEN true THEN 'bot' WHEN false THEN 'human' ELSE 'unlabeled' END AS verdict
    FROM (SELECT user_id, count(*) AS n FROM log_events GROUP BY ALL)
    LEFT JOIN (
        SELECT user_id, last(is_bot ORDER BY reviewed_ts, review_id) AS is_bot
        FROM account_reviews WHERE is_bot IS NOT NULL GROUP BY user_id) USING (user_id)
)
SELECT *, coalesce(users / nullif(sum(users) OVER (PARTITION BY verdict), 0) * 100, 0) AS share_pct
FROM (
    SELECT verdict, flagged, count(n) AS users, coalesce(sum(n), 0)::BIGINT AS events
    FROM (SELECT * FROM unnest(['bot', 'human', 'unlabeled']) AS v (verdict),
                        unnest([true, false]) AS f (flagged))
    LEFT JOIN judged USING (verdict, flagged) GROUP BY ALL)
