-- The newest run summarised per runner.
WITH s AS (SELECT * FROM @run_status_summary
           WHERE run_id = (SELECT run_id FROM @latest_run_results LIMIT 1))
SELECT run_id, runner, passed, failed, warned, errored, total,
       ((2000 * passed + greatest(total, 1)) // (2 * greatest(total, 1))) / 10.0 AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM s
