-- Each timing against the median of the five before it.
SELECT run_id, replace(metric, '_seconds', '') AS stage, value AS seconds,
       median(value) OVER recent AS usual_seconds, value / median(value) OVER recent AS slowdown
FROM run_metrics WHERE metric LIKE '%seconds' AND value > 0
WINDOW recent AS (PARTITION BY log_id, code_version, metric ORDER BY saved_ts, run_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY usual_seconds IS NOT NULL
