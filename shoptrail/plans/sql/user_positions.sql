-- Where each user lies among all events sorted by user and time.
SELECT user_id, min(place) AS first_row, max(place) AS last_row,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (SELECT *, row_number() OVER (ORDER BY user_id, timestamp) AS place FROM log_events)
GROUP BY ALL
