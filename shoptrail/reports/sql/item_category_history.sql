-- The periods in which an item's daily majority category stayed the same.
WITH daily AS (
    SELECT item_id, event_date, first(category_id ORDER BY votes DESC, category_id) AS category_id
    FROM (
        SELECT item_id, event_date, category_id, count(*) AS votes FROM dated_rows
        WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT item_id, min(event_date) AS valid_from,
       lead(min(event_date)) OVER (PARTITION BY item_id ORDER BY min(event_date)) AS valid_to,
       category_id, count(*) AS days_seen
FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY event_date)
            - row_number() OVER (PARTITION BY item_id, category_id ORDER BY event_date) AS island
    FROM daily)
GROUP BY item_id, category_id, island
