-- Events and users per day and behavior, over the log and all deliveries.
SELECT event_date, behavior_type, count(DISTINCT (user_id, item_id, timestamp)) AS events,
       count(DISTINCT user_id) AS users,
       max(max(delivery_no)) OVER (PARTITION BY event_date) AS restated_by
FROM (
    SELECT *, DATE '1970-01-01' + ((timestamp + 28800) // 86400)::INT AS event_date
    FROM delivered_rows)
GROUP BY event_date, behavior_type
