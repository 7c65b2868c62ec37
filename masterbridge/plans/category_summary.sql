-- Checks and passes per run and category.
WITH r AS (
  SELECT h.run_id, h.status, coalesce(c.category, 'Other') AS category
  FROM @history_rows h JOIN @categorize_checks c ON h.runner = c.runner AND h.check_name = c.check_name),
g AS (SELECT run_id, category, count(*) AS total, count(*) FILTER (WHERE status = 'pass') AS passed
      FROM r GROUP BY 1, 2)
SELECT run_id, category, total, passed, total - passed AS failed,
       ((2000 * passed + total) // (2 * total)) / 10.0 AS pass_rate
FROM g
