-- Events and users in hour-long windows that start every 15 minutes.
SELECT (timestamp // 900 - back) * 900 AS window_start, behavior_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM timely_events, range(4) AS steps (back) GROUP BY ALL
