-- The default extension check: raw securities delivered without an id.
SELECT 'raw securities delivered without an id' AS description,
       'SELECT count(*) FROM securities WHERE sec_id IS NULL' AS query,
       count(*) AS observed, CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(NULL AS VARCHAR) AS message
FROM securities WHERE sec_id IS NULL
