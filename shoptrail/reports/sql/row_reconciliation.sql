-- Raw rows by behavior and by how far they get.
WITH reached (behavior_type, step) AS (
    SELECT behavior_type, 'raw' FROM behavior_log
    UNION ALL SELECT behavior_type, 'valid' FROM valid_rows
    UNION ALL SELECT behavior_type, 'event' FROM log_events
    UNION ALL SELECT behavior_type, 'final' FROM bot_free
)
SELECT behavior_group,
       count(*) FILTER (step = 'raw') AS raw_rows,
       count(*) FILTER (step = 'raw') - count(*) FILTER (step = 'valid') AS filtered_rows,
       count(*) FILTER (step = 'valid') - count(*) FILTER (step = 'event') AS duplicate_rows,
       count(*) FILTER (step = 'event') - count(*) FILTER (step = 'final') AS flagged_rows,
       count(*) FILTER (step = 'final') AS final_rows
FROM unnest(['pv', 'fav', 'cart', 'buy', 'other']) AS g (behavior_group)
LEFT JOIN reached
    ON behavior_group = if(behavior_type IN ('pv', 'fav', 'cart', 'buy'), behavior_type, 'other')
GROUP BY ALL
