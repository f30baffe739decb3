-- Unflagged users' sessions by their first category.
SELECT category_id, count(*) AS sessions, avg(n) AS mean_events,
       count(*) FILTER (n = 1) / count(*) * 100 AS bounce_pct,
       count(*) FILTER (bought) / count(*) * 100 AS buying_pct
FROM (
    SELECT session_no, count(*) AS n, bool_or(behavior_type = 'buy') AS bought,
           first(category_id ORDER BY timestamp, category_id)
               FILTER (category_id IS NOT NULL) AS category_id
    FROM bot_free GROUP BY session_no)
GROUP BY category_id
