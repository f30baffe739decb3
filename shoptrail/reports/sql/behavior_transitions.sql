-- Steps between neighboring events of a session.
WITH linked AS (
    SELECT behavior_type, lag(behavior_type) OVER visit AS before,
           lead(behavior_type) OVER visit AS after, timestamp - lag(timestamp) OVER visit AS pause
    FROM sessionized
    WINDOW visit AS (PARTITION BY session_no ORDER BY timestamp, behavior_rank, item_id)
),
steps (from_state, to_state, pause) AS (
    SELECT coalesce(before, 'start'), behavior_type, pause FROM linked
    UNION ALL SELECT behavior_type, 'end', NULL FROM linked WHERE after IS NULL
)
SELECT from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share, avg(pause) AS mean_seconds
FROM steps GROUP BY from_state, to_state
