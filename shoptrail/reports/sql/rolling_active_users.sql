-- Distinct users of the 1, 7 and 30 days up to each calendar day.
WITH active AS (
    SELECT DISTINCT user_id, event_date AS seen,
           min(event_date) OVER (PARTITION BY user_id) AS joined
    FROM dated_rows
),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS event_date
    FROM active
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (joined = event_date) AS new_users
FROM calendar LEFT JOIN active ON seen BETWEEN event_date - 29 AND event_date GROUP BY ALL
