-- One flat row per readable run.
SELECT r.run_id, r.log_id, r.code_version, doc ->> '$.pipeline_date' AS run_date,
       max(value) FILTER (metric = 'total_seconds') AS total_seconds,
       max(value) FILTER (metric = 'extract_seconds') AS extract_seconds,
       max(value) FILTER (metric = 'dedup_seconds') AS dedup_seconds,
       max(value) FILTER (metric = 'session_seconds') AS session_seconds,
       max(value) FILTER (metric = 'abnormal_seconds') AS abnormal_seconds,
       max(value) FILTER (metric = 'load_seconds') AS load_seconds,
       CASE WHEN json_type(doc, '$.load.row_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.load.row_count' AS BIGINT) END AS final_row_count,
       max(value) FILTER (metric = 'file_size_mb') AS file_size_mb
FROM readable_runs r JOIN run_metrics USING (run_id) GROUP BY ALL
