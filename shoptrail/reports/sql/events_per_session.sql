-- Events, sessions and their ratio.
SELECT count(*) AS total_rows, count(DISTINCT session_no) AS session_count,
       printf('%.2f', total_rows / nullif(session_count, 0))::DOUBLE AS events_per_session
FROM sessionized
