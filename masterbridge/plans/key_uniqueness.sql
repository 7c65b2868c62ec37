-- Rows minus distinct non-null values of each key column.
WITH u AS (
  SELECT 'securities' AS table_name, 'sec_id' AS column_name, count(*) - count(DISTINCT sec_id) AS violations FROM securities
  UNION ALL SELECT 'asset_classes', 'asset_cls_code', count(*) - count(DISTINCT asset_cls_code) FROM asset_classes
  UNION ALL SELECT 'stage_securities', 'security_id', count(*) - count(DISTINCT security_id) FROM @stage_securities
  UNION ALL SELECT 'map_asset_class', 'source_asset_class_code', count(*) - count(DISTINCT source_asset_class_code) FROM @map_asset_class
  UNION ALL SELECT 'map_strategy', 'security_id', count(*) - count(DISTINCT security_id) FROM @map_strategy
  UNION ALL SELECT 'build_security_mart', 'SECURITY_ID', count(*) - count(DISTINCT SECURITY_ID) FROM @build_security_mart
)
SELECT table_name, column_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
