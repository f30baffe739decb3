-- Each user's fullest sliding minute and hour.
SELECT user_id, max(in_minute) AS peak_minute_events,
       first(timestamp ORDER BY in_minute DESC, timestamp) AS peak_minute_end,
       max(in_hour) AS peak_hour_events
FROM (
    SELECT user_id, timestamp,
           count(*) OVER (PARTITION BY user_id ORDER BY timestamp RANGE 59 PRECEDING) AS in_minute,
           count(*) OVER (PARTITION BY user_id ORDER BY timestamp RANGE 3599 PRECEDING) AS in_hour
    FROM log_events)
GROUP BY ALL
