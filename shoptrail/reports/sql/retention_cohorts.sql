-- Active users by first day and days since.
WITH cohorts AS (
    SELECT user_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_users
    FROM dated_rows GROUP BY user_id
)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users * 100 AS retention_pct
FROM dated_rows JOIN cohorts USING (user_id) GROUP BY cohort_date, day_offset, cohort_users
