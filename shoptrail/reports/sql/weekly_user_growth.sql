-- Each week's users by whether and when they were seen before.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM dated_rows
),
marked AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new,
           (user_id, week_start - 7) IN (SELECT (user_id, week_start) FROM active) AS stayed,
           (user_id, week_start + 7) IN (SELECT (user_id, week_start) FROM active) AS stays
    FROM active
),
weeks AS (
    SELECT week_start,
           greatest(0, least(week_start + 6, last_day) - greatest(week_start, first_day) + 1)::INT
               AS covered_days
    FROM covered_period, (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        FROM active) AS calendar (week_start)
)
SELECT w.week_start, covered_days, count(user_id) AS active_users,
       count(*) FILTER (is_new) AS new_users, count(*) FILTER (stayed) AS retained_users,
       count(*) FILTER (NOT is_new AND NOT stayed) AS returning_users,
       if(covered_days > 0,
          (SELECT count(*) FROM marked p WHERE p.week_start = w.week_start - 7 AND NOT p.stays),
          NULL) AS lost_users
FROM weeks w LEFT JOIN marked m ON m.week_start = w.week_start GROUP BY w.week_start, covered_days
