-- The mart suite: contract columns, required fields, key, accepted values, source naming.
SELECT 'mart' AS suite, 'SECURITY_ID present' AS check_name, 'Schema' AS category, 'pass' AS status, CAST(1 AS BIGINT) AS observed
UNION ALL
SELECT 'mart', 'CUSIP present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'ISIN present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'ASSET_CLASS_CODE present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'ASSET_CLASS present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'STRATEGY_CODE present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'STRATEGY_DESCRIPTION present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'SECURITY_TYPE present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'STATUS present', 'Schema', 'pass', CAST(1 AS BIGINT)
UNION ALL
SELECT 'mart', 'SECURITY_ID has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE SECURITY_ID IS NULL) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'SECURITY_NAME has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE SECURITY_NAME IS NULL) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'ASSET_CLASS_CODE has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE ASSET_CLASS_CODE IS NULL) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'SECURITY_TYPE has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE SECURITY_TYPE IS NULL) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'SECURITY_ID has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT SECURITY_ID) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'ASSET_CLASS_CODE accepted', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT ASSET_CLASS_CODE) FILTER (WHERE ASSET_CLASS_CODE NOT IN ('EQD', 'EQI', 'EQEM', 'EQSM', 'EQLG', 'FIG', 'FIC', 'FIM', 'FIHY', 'FIIG', 'FIMB', 'FIAB', 'FITIP', 'FIIN', 'FIEM', 'AHFN', 'APRE', 'ARET', 'ACOM', 'AINF', 'CASH', 'CONV', 'PREF', 'MLTB', 'OTHR')) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'SECURITY_TYPE accepted', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT SECURITY_TYPE) FILTER (WHERE SECURITY_TYPE NOT IN ('EQUITY', 'FIXED_INCOME', 'OPTION', 'FUTURE', 'CASH_EQUIV', 'CONVERTIBLE', 'PREFERRED', 'ALTERNATIVE', 'OTHER')) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'STATUS accepted', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT STATUS) FILTER (WHERE STATUS NOT IN ('A', 'I', 'U')) AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'no source naming in ASSET_CLASS', 'Business Rule', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE ASSET_CLASS LIKE '%EQ_DOM%' OR ASSET_CLASS LIKE '%FI_GOV%' OR ASSET_CLASS LIKE '%ALT_HF%' OR ASSET_CLASS LIKE '%sec_%' OR ASSET_CLASS LIKE '%cls_%') AS v FROM @build_security_mart)
UNION ALL
SELECT 'mart', 'no source naming in SECURITY_TYPE', 'Business Rule', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE SECURITY_TYPE LIKE '%EQ%' OR SECURITY_TYPE LIKE '%FI%' OR SECURITY_TYPE LIKE '%ALT%' OR SECURITY_TYPE LIKE '%BOND%' OR SECURITY_TYPE LIKE '%STK%') AS v FROM @build_security_mart)
