-- Terms that the statements in the sql folders share, at the default rules.
WITH valid_rows AS (
    SELECT * FROM behavior_log
    WHERE user_id > 0
      AND timestamp BETWEEN 1483200000 AND 1514764799
      AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
),
dated_rows AS (
    SELECT *, DATE '1970-01-01' + ((timestamp + 28800) // 86400)::INT AS event_date FROM valid_rows
),
covered_period AS (
    WITH days AS (
        SELECT event_date, count(DISTINCT user_id) AS users,
               min(timestamp) AS first_ts, max(timestamp) AS last_ts
        FROM dated_rows GROUP BY ALL)
    SELECT min(first_ts) AS log_start, max(last_ts) + 1 AS log_end,
           min(event_date) AS first_day, max(event_date) AS last_day
    FROM days
    WHERE users * 5 >= (
        SELECT min(users) FROM (
            SELECT users FROM days
            QUALIFY 2 * sum(users) OVER (ORDER BY users) >= sum(users) OVER ()))
),
log_events AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior_type, timestamp, event_date,
           list_position(['pv', 'fav', 'cart', 'buy'], behavior_type) AS behavior_rank
    FROM dated_rows GROUP BY ALL
),
paused_events AS (
    SELECT *, timestamp - lag(timestamp) OVER (
        PARTITION BY user_id ORDER BY timestamp, behavior_type, item_id NULLS FIRST) AS timediff
    FROM log_events
),
sessionized AS (
    SELECT *, coalesce(timediff > 1800, true) AS is_new_session,
           count(*) FILTER (coalesce(timediff > 1800, true))
               OVER (PARTITION BY user_id ORDER BY timestamp) AS session_seq,
           count(*) FILTER (coalesce(timediff > 1800, true))
               OVER (ORDER BY user_id, timestamp) AS session_no
    FROM paused_events
),
sessions AS (
    SELECT user_id, session_seq, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS behavior_num, max(timestamp) - min(timestamp) AS session_duration
    FROM sessionized GROUP BY ALL
),
behavior_sessions AS (
    SELECT user_id, behavior_type, session_seq,
           min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS behavior_num, max(timestamp) - min(timestamp) AS session_duration
    FROM (
        SELECT *, count(*) FILTER (coalesce(pause > 1800, true))
            OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS session_seq
        FROM (
            SELECT *, timestamp - lag(timestamp)
                OVER (PARTITION BY user_id, behavior_type ORDER BY timestamp) AS pause
            FROM log_events))
    GROUP BY ALL
),
abnormal_sessions AS (
    SELECT * FROM behavior_sessions WHERE session_duration > 28800 AND behavior_num >= 10
),
bot_free AS (
    SELECT * FROM sessionized WHERE user_id NOT IN (SELECT user_id FROM abnormal_sessions)
),
stages (stage_order, stage, behaviors) AS (
    VALUES (1, 'view', ['pv']), (2, 'fav_or_cart', ['fav', 'cart']), (3, 'buy', ['buy'])
),
valid_messages AS (
    SELECT * FROM behavior_feed
    WHERE user_id > 0
      AND timestamp BETWEEN 1483200000 AND 1514764799
      AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
),
timely_events AS (
    SELECT DISTINCT user_id, item_id, behavior_type, timestamp
    FROM valid_messages WHERE abs(arrived_ts - timestamp) <= 3600
),
delivered_rows AS (
    SELECT 0 AS delivery_no, * FROM valid_rows
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, arrived_ts) FROM valid_messages
),
split_lines AS (
    SELECT *, len(fields) = 5 AND list_bool_and([
        f IS NULL OR (regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL)
        FOR f IN [fields[1], fields[2], fields[3], fields[5]]]) AS well_formed
    FROM (
        SELECT *, [nullif(regexp_replace(f, '^"(.*)"$', '\1', 's'), '')
                   FOR f IN string_split(line, ',')] AS fields
        FROM csv_lines)
),
parsed_lines AS (
    SELECT line_id, file_name,
           if(well_formed, try_cast(fields[1] AS BIGINT), NULL) AS user_id,
           if(well_formed, try_cast(fields[2] AS BIGINT), NULL) AS item_id,
           if(well_formed, try_cast(fields[3] AS BIGINT), NULL) AS category_id,
           if(well_formed, fields[4], NULL) AS behavior_type,
           if(well_formed, try_cast(fields[5] AS BIGINT), NULL) AS timestamp,
           CASE WHEN line = '' THEN 'empty'
                WHEN NOT well_formed THEN 'malformed'
                WHEN user_id > 0 AND timestamp BETWEEN 1483200000 AND 1514764799
                     AND behavior_type IN ('pv', 'fav', 'cart', 'buy') THEN 'valid'
                ELSE 'invalid' END AS status
    FROM split_lines
),
readable_runs AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM run_records)
    WHERE json_type(doc) = 'OBJECT'
),
run_metrics AS (
    SELECT run_id, log_id, code_version, saved_ts, metric,
           CASE WHEN json_type(doc, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract(doc, field)::DOUBLE END AS value
    FROM readable_runs, (VALUES
        ('total_seconds', '$.total_elapsed_seconds'),
        ('extract_seconds', '$.extract.elapsed'),
        ('dedup_seconds', '$.transform.dedup.elapsed'),
        ('session_seconds', '$.transform.session.elapsed'),
        ('abnormal_seconds', '$.transform.abnormal.elapsed'),
        ('load_seconds', '$.load.elapsed'),
        ('final_row_count', '$.load.row_count'),
        ('file_size_mb', '$.load.file_size_mb')) AS fields (metric, field)
)
