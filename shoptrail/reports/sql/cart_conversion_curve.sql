-- For each day of waiting, the carts still open and watched throughout it, and those bought in it.
WITH carts AS (
    SELECT min(b.timestamp) - c.timestamp AS wait,
           if(c.timestamp >= log_start, (log_end - c.timestamp) // 86400, 0) AS watched
    FROM covered_period, log_events c
    LEFT JOIN (SELECT * FROM log_events WHERE behavior_type = 'buy') b
        ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.timestamp >= c.timestamp
    WHERE c.behavior_type = 'cart' AND c.item_id IS NOT NULL
    GROUP BY c.user_id, c.item_id, c.timestamp, log_start, log_end
)
SELECT *, (1 - product(1 - bought / greatest(open_carts, 1)) OVER (ORDER BY days)) * 100
           AS converted_pct,
       (SELECT count(*) FROM carts WHERE watched < 1) AS unwatched_carts
FROM (
    SELECT day::INT AS days,
           count(*) FILTER (coalesce(wait >= (day - 1) * 86400, true)) AS open_carts,
           count(*) FILTER (wait // 86400 = day - 1) AS bought
    FROM range(1, 367) AS waits (day) JOIN carts ON day <= watched
    GROUP BY day)
