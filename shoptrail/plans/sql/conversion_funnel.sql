-- Users per stage, with rates as text.
WITH counted AS (
    SELECT stage_order, stage, count(DISTINCT user_id) AS users
    FROM stages LEFT JOIN valid_rows ON list_contains(behaviors, behavior_type)
    GROUP BY ALL
)
SELECT stage_order, stage, users,
       printf('%.4f', if(stage_order = 1, 100,
           coalesce(users / nullif(lag(users) OVER down, 0) * 100, 0))) AS step_rate_pct,
       printf('%.4f', if(stage_order = 1, 100,
           coalesce(users / nullif(first_value(users) OVER down, 0) * 100, 0))) AS overall_rate_pct
FROM counted WINDOW down AS (ORDER BY stage_order)
