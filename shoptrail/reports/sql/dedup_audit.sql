-- Rows before and after deduplication.
SELECT *, rows_before - rows_after AS dup_count,
       printf('%.4f', coalesce(dup_count / nullif(rows_before, 0) * 100, 0))::DOUBLE AS dup_ratio
FROM (
    SELECT name AS behavior_type,
           (SELECT count(*) FROM valid_rows v WHERE name IN ('total', v.behavior_type))
               AS rows_before,
           (SELECT count(*) FROM log_events e WHERE name IN ('total', e.behavior_type))
               AS rows_after
    FROM unnest(['pv', 'fav', 'cart', 'buy', 'total']) AS names (name))
