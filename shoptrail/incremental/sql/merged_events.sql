-- The events of the log and all deliveries, with their latest known category.
SELECT user_id, item_id,
       first(category_id ORDER BY delivery_no DESC, category_id)
           FILTER (category_id IS NOT NULL) AS category_id,
       behavior_type, timestamp,
       min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
FROM delivered_rows GROUP BY ALL
