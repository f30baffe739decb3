-- Logs without a readable run of v1 or of v2.
SELECT * FROM (
    SELECT DISTINCT log_id,
           log_id IN (SELECT log_id FROM readable_runs WHERE code_version = 'v1') AS has_v1,
           log_id IN (SELECT log_id FROM readable_runs WHERE code_version = 'v2') AS has_v2
    FROM run_records)
WHERE NOT (has_v1 AND has_v2)
