-- Top five slowest checks of every run.
SELECT run_id, CAST(rnk AS INTEGER) AS rank, runner, suite, check_name, execution_time FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY execution_time DESC NULLS LAST,
           runner ASC NULLS FIRST, suite ASC NULLS FIRST, check_name ASC NULLS FIRST) AS rnk
  FROM @history_rows)
WHERE rnk <= 5
