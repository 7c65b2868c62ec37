-- The newest run's distinct rows.
WITH h AS (SELECT * FROM @history_rows),
newest AS (SELECT run_id FROM h ORDER BY run_started_at DESC, run_id DESC LIMIT 1)
SELECT * FROM h WHERE run_id = (SELECT run_id FROM newest)
