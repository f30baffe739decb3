-- Dropped rows by the rules they break.
SELECT CASE WHEN user_id IS NULL THEN 'missing'
            WHEN user_id <= 0 THEN 'not_positive' ELSE 'ok' END AS user_fault,
       CASE WHEN behavior_type IS NULL THEN 'missing'
            WHEN behavior_type IN ('pv', 'fav', 'cart', 'buy') THEN 'ok'
            ELSE 'unknown' END AS behavior_fault,
       CASE WHEN timestamp IS NULL THEN 'missing'
            WHEN timestamp < 1483200000 THEN 'too_early'
            WHEN timestamp > 1514764799 THEN 'too_late' ELSE 'ok' END AS time_fault,
       count(*) AS rejected_rows
FROM (SELECT * FROM behavior_log EXCEPT ALL SELECT * FROM valid_rows)
GROUP BY ALL
