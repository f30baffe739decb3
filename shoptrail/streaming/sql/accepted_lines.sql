-- The values of every valid line.
SELECT user_id, item_id, category_id, behavior_type, timestamp
FROM parsed_lines WHERE status = 'valid'
