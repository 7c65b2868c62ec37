-- The cross-layer reconciliation suite.
SELECT 'reconciliation' AS suite, 'mart rows equal source rows' AS check_name, 'Reconciliation' AS category, CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(v AS BIGINT) AS observed
FROM (SELECT abs((SELECT count(*) FROM @build_security_mart) - (SELECT count(*) FROM securities)) AS v FROM (SELECT 1))
UNION ALL
SELECT 'reconciliation', 'mart rows equal staged rows', 'Reconciliation', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT abs((SELECT count(*) FROM @build_security_mart) - (SELECT count(*) FROM @stage_securities)) AS v FROM (SELECT 1))
UNION ALL
SELECT 'reconciliation', 'no source security missing from mart', 'Reconciliation', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT violations AS v FROM @source_missing_from_mart)
UNION ALL
SELECT 'reconciliation', 'no mart security without a source', 'Reconciliation', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT violations AS v FROM @mart_orphans)
