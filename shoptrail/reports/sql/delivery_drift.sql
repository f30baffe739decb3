-- Half the summed differences between each delivery's shares and the log's, over all values.
WITH cells AS (
    SELECT d.delivery_no, dimension,
           CASE dimension WHEN 'behavior_type' THEN behavior_type
                          WHEN 'category_id' THEN category_id::VARCHAR
                          ELSE ((timestamp + 28800) % 86400 // 3600)::VARCHAR END AS value,
           count(*) FILTER (r.delivery_no = d.delivery_no) AS own,
           count(*) FILTER (r.delivery_no = 0) AS usual
    FROM (SELECT DISTINCT delivery_no FROM behavior_feed) AS d
    CROSS JOIN unnest(['behavior_type', 'category_id', 'hour_of_day']) AS named (dimension)
    LEFT JOIN delivered_rows r ON true
    GROUP BY 1, 2, 3
)
SELECT delivery_no, dimension, sum(own)::BIGINT AS valid_rows,
       sum(if(usual = 0, own, 0))::BIGINT AS unseen_rows, sum(apart) / 2 AS distance
FROM (
    SELECT *, abs(own / nullif(sum(own) OVER mix, 0) - usual / nullif(sum(usual) OVER mix, 0))
        AS apart
    FROM cells WINDOW mix AS (PARTITION BY delivery_no, dimension))
GROUP BY ALL
