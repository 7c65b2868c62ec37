-- Class resolved for every security (error); no fallback-tier class (warn).
WITH m AS (SELECT * FROM @build_security_mart),
v AS (SELECT count(*) FILTER (WHERE ASSET_CLASS_CODE IS NULL) AS a,
             count(*) FILTER (WHERE _L1_MAPPING_METHOD = 'FALLBACK') AS b FROM m)
SELECT 'asset_class_resolved' AS rule, 'error' AS severity, a AS violations,
       CASE WHEN a = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
UNION ALL
SELECT 'no_fallback_mapping', 'warn', b, CASE WHEN b = 0 THEN 'pass' ELSE 'warn' END FROM v
