-- Verdict and pass rate (half-up, one decimal) of every run.
WITH c AS (
  SELECT run_id, max(run_started_at) AS run_started_at, count(*) AS total,
         count(*) FILTER (WHERE status = 'pass') AS passed, count(*) FILTER (WHERE status = 'fail') AS failed
  FROM @history_rows GROUP BY run_id)
SELECT run_id, run_started_at, total, passed, failed,
       ((2000 * passed + greatest(total, 1)) // (2 * greatest(total, 1))) / 10.0 AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM c
