-- The five declared source tests.
WITH t AS (
  SELECT 'unique_securities_sec_id' AS test_name,
         (SELECT count(*) FROM (SELECT sec_id FROM securities WHERE sec_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_securities_sec_id', (SELECT count(*) FROM securities WHERE sec_id IS NULL)
  UNION ALL SELECT 'unique_asset_classes_asset_cls_code',
         (SELECT count(*) FROM (SELECT asset_cls_code FROM asset_classes WHERE asset_cls_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_asset_classes_asset_cls_code', (SELECT count(*) FROM asset_classes WHERE asset_cls_code IS NULL)
  UNION ALL SELECT 'not_null_security_classifications_sec_id', (SELECT count(*) FROM security_classifications WHERE sec_id IS NULL))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
