-- Runs whose body is not one JSON object.
SELECT run_id, log_id, code_version, saved_ts,
       if(regexp_matches(body, '\S'), 'damaged', 'empty') AS fault
FROM run_records ANTI JOIN readable_runs USING (run_id)
