-- Whether each record's counts agree.
WITH counts AS (
    SELECT run_id,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS HUGEINT), NULL)
            FOR v IN json_extract(doc, [
                '$.extract.raw_rows', '$.extract.valid_rows', '$.extract.filtered_rows',
                '$.transform.dedup.rows_before', '$.transform.dedup.rows_after',
                '$.transform.session.total_rows', '$.transform.abnormal.abnormal_user_count',
                '$.load.row_count'])] AS n,
           [if(json_type(p, '$.rows') IN ('BIGINT', 'UBIGINT'),
               try_cast(json_extract(p, '$.rows') AS HUGEINT), NULL)
            FOR p IN json_extract(doc, '$.extract.partitions.*')] AS parts
    FROM readable_runs
)
SELECT run_id, n IS NOT NULL AS readable,
       n[1] = n[2] + n[3] AS extract_ok,
       if(list_count(parts) = len(parts), list_sum(parts) = n[2], NULL) AS partitions_ok,
       n[4] = n[2] AS dedup_ok,
       n[6] = n[5] AS session_ok,
       CASE WHEN n[7] > 0 THEN n[8] < n[6] WHEN n[7] <= 0 THEN n[8] = n[6] END AS load_ok
FROM run_records LEFT JOIN counts USING (run_id)
