-- Outcome counts per run and runner.
SELECT run_id, runner,
  count(*) FILTER (WHERE status = 'pass') AS passed, count(*) FILTER (WHERE status = 'fail') AS failed,
  count(*) FILTER (WHERE status = 'warn') AS warned,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('pass', 'fail', 'warn')) AS errored, count(*) AS total
FROM @history_rows GROUP BY run_id, runner
