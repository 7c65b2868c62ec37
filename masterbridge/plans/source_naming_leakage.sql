-- Mart class names and types matching source-naming LIKE patterns.
WITH m AS (SELECT * FROM @build_security_mart),
v AS (
  SELECT count(*) FILTER (WHERE ASSET_CLASS LIKE '%EQ_DOM%' OR ASSET_CLASS LIKE '%FI_GOV%' OR ASSET_CLASS LIKE '%ALT_HF%'
                           OR ASSET_CLASS LIKE '%sec_%' OR ASSET_CLASS LIKE '%cls_%') AS a,
         count(*) FILTER (WHERE SECURITY_TYPE LIKE '%EQ%' OR SECURITY_TYPE LIKE '%FI%' OR SECURITY_TYPE LIKE '%ALT%'
                           OR SECURITY_TYPE LIKE '%BOND%' OR SECURITY_TYPE LIKE '%STK%') AS b
  FROM m)
SELECT 'ASSET_CLASS' AS column_name, a AS violations, CASE WHEN a = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
UNION ALL SELECT 'SECURITY_TYPE', b, CASE WHEN b = 0 THEN 'pass' ELSE 'fail' END FROM v
