-- Open sessions per hour. The count can only peak when the hour or a session begins.
WITH clipped AS (
    SELECT *, greatest(session_start, hour_start) AS opens
    FROM (
        SELECT *, unnest(range(session_start // 3600 * 3600, session_end + 1, 3600)) AS hour_start
        FROM sessions)
)
SELECT hour_start, count(*) AS open_sessions, max(together) AS peak_sessions
FROM (
    SELECT a.hour_start, a.user_id, a.session_seq, count(*) AS together
    FROM clipped a JOIN clipped b
        ON a.hour_start = b.hour_start AND a.opens BETWEEN b.session_start AND b.session_end
    GROUP BY ALL)
GROUP BY ALL
