-- Per check: runs, failures, status flips between consecutive runs, latest status.
WITH h AS (
  SELECT runner, suite, check_name, run_id, run_started_at, status,
         lag(status) OVER w AS prev_status, row_number() OVER w AS pos,
         count(*) OVER (PARTITION BY runner, suite, check_name) AS n
  FROM @history_rows
  WINDOW w AS (PARTITION BY runner, suite, check_name ORDER BY run_started_at, run_id))
SELECT runner, suite, check_name, count(*) AS runs, count(*) FILTER (WHERE status = 'fail') AS failed_runs,
       count(*) FILTER (WHERE pos > 1 AND prev_status IS DISTINCT FROM status) AS status_changes,
       max(CASE WHEN pos = n THEN status END) AS last_status, max(CASE WHEN pos = n THEN run_id END) AS last_run_id
FROM h GROUP BY runner, suite, check_name
