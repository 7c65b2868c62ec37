-- The staged securities suite.
SELECT 'staging' AS suite, 'security_id has no nulls' AS check_name, 'Completeness' AS category, CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(v AS BIGINT) AS observed
FROM (SELECT count(*) FILTER (WHERE security_id IS NULL) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'security_id has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT security_id) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'asset_class_code has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE asset_class_code IS NULL) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'currency is three letters', 'Format', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE length(currency_iso) <> 3) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'country is two letters', 'Format', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE length(country_iso) <> 2) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'codes are upper case', 'Standardization', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE asset_class_code <> upper(asset_class_code)) AS v FROM @stage_securities)
UNION ALL
SELECT 'staging', 'staged rows equal raw rows', 'Reconciliation', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT abs((SELECT count(*) FROM @stage_securities) - (SELECT count(*) FROM securities)) AS v FROM (SELECT 1))
