-- Distinct rows stored per run.
SELECT run_id, max(run_started_at) AS run_started_at, count(*) AS rows_written
FROM @history_rows GROUP BY run_id
