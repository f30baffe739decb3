-- The status and parsed values of every non-empty line.
SELECT line_id, status, user_id, item_id, category_id, behavior_type, timestamp
FROM parsed_lines WHERE status <> 'empty'
