-- Each buyer's fifth by last purchase and by number of purchases.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_buy_ts) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score
FROM (
    SELECT user_id, max(timestamp) AS last_buy_ts, count(*) AS purchases
    FROM log_events WHERE behavior_type = 'buy' GROUP BY ALL)
