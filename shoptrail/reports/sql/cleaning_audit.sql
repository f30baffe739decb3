-- Rows kept and dropped by cleaning.
SELECT raw_rows, kept AS valid_rows, raw_rows - kept AS filtered_rows,
       printf('%.4f', coalesce(filtered_rows / nullif(raw_rows, 0) * 100, 0))::DOUBLE
           AS filtered_ratio,
       pv_rows, fav_rows, cart_rows, buy_rows
FROM (
    SELECT (SELECT count(*) FROM behavior_log) AS raw_rows, count(*) AS kept,
           count(*) FILTER (behavior_type = 'pv') AS pv_rows,
           count(*) FILTER (behavior_type = 'fav') AS fav_rows,
           count(*) FILTER (behavior_type = 'cart') AS cart_rows,
           count(*) FILTER (behavior_type = 'buy') AS buy_rows
    FROM valid_rows)
