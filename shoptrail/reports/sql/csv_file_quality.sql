-- Each file's lines by outcome.
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (status = 'empty') AS empty_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'invalid') AS invalid_rows,
       count(*) FILTER (status = 'valid') AS valid_rows,
       min(timestamp) FILTER (status = 'valid') AS first_ts,
       max(timestamp) FILTER (status = 'valid') AS last_ts
FROM parsed_lines GROUP BY ALL
