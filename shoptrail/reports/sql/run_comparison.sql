-- The change in each metric from a log's latest v1 run to its latest v2 run.
WITH latest AS (
    SELECT * FROM run_metrics
    QUALIFY rank() OVER (PARTITION BY log_id, code_version ORDER BY saved_ts DESC, run_id DESC) = 1
)
SELECT log_id, metric, a.value AS v1_value, b.value AS v2_value,
       CASE WHEN a.value IS NULL OR b.value IS NULL THEN NULL
            WHEN a.value <= 0 THEN 0
            ELSE printf('%.1f', (b.value - a.value) / a.value * 100)::DOUBLE END AS change_pct
FROM latest a JOIN latest b USING (log_id, metric)
WHERE a.code_version = 'v1' AND b.code_version = 'v2'
