-- The 50 commonest collapsed behavior sequences.
WITH paths AS (
    SELECT user_id, session_no,
           string_agg(behavior_type, '>' ORDER BY timestamp, behavior_rank) AS path
    FROM (
        SELECT * FROM bot_free
        QUALIFY behavior_type IS DISTINCT FROM lag(behavior_type)
            OVER (PARTITION BY session_no ORDER BY timestamp, behavior_rank))
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path,
       count(*) AS sessions, count(DISTINCT user_id) AS users
FROM paths GROUP BY path QUALIFY path_rank <= 50
