-- The funnel of all valid messages.
SELECT *, if(stage_order = 1, 100, coalesce(
    users / nullif(first_value(users) OVER (ORDER BY stage_order), 0) * 100, 0)) AS overall_rate_pct
FROM (
    SELECT stage_order, stage, count(DISTINCT user_id) AS users
    FROM stages LEFT JOIN valid_messages ON list_contains(behaviors, behavior_type)
    GROUP BY ALL)
