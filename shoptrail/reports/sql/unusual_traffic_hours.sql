-- Hours whose users are far from the median of that hour over the week before.
WITH hourly AS (
    SELECT timestamp // 3600 * 3600 AS hour_start, count(DISTINCT user_id) AS seen
    FROM valid_rows GROUP BY ALL
),
hours AS (
    SELECT hour_start, coalesce(seen, 0) AS users
    FROM (SELECT unnest(range(log_start // 3600 * 3600, log_end, 3600)) FROM covered_period)
        AS calendar (hour_start)
    LEFT JOIN hourly USING (hour_start)
)
SELECT h.hour_start, h.users, median(b.users)::DOUBLE AS usual_users,
       CASE WHEN h.users * 1.5 < usual_users THEN 'drop'
            WHEN h.users > usual_users * 1.5 THEN 'surge' END AS kind
FROM hours h, range(1, 8) AS days (back), hours b
WHERE b.hour_start = h.hour_start - back * 86400
GROUP BY h.hour_start, h.users
HAVING kind IS NOT NULL AND usual_users > 0 AND abs(h.users - usual_users) >= 20
UNION ALL
SELECT hour_start, seen, NULL, 'outside_log' FROM hourly ANTI JOIN hours USING (hour_start)
