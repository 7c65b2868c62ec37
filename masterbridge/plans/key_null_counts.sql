-- NULL counts of key and required columns, raw and staged.
WITH n AS (
  SELECT 'securities' AS table_name, 'sec_id' AS column_name, count(*) FILTER (WHERE sec_id IS NULL) AS null_count FROM securities
  UNION ALL SELECT 'asset_classes', 'asset_cls_code', count(*) FILTER (WHERE asset_cls_code IS NULL) FROM asset_classes
  UNION ALL SELECT 'security_classifications', 'sec_id', count(*) FILTER (WHERE sec_id IS NULL) FROM security_classifications
  UNION ALL SELECT 'stage_securities', 'security_id', count(*) FILTER (WHERE security_id IS NULL) FROM @stage_securities
  UNION ALL SELECT 'stage_securities', 'asset_class_code', count(*) FILTER (WHERE asset_class_code IS NULL) FROM @stage_securities
  UNION ALL SELECT 'stage_asset_classes', 'asset_class_code', count(*) FILTER (WHERE asset_class_code IS NULL) FROM @stage_asset_classes
  UNION ALL SELECT 'stage_asset_classes', 'asset_class_name', count(*) FILTER (WHERE asset_class_name IS NULL) FROM @stage_asset_classes
)
SELECT table_name, column_name, null_count, CASE WHEN null_count = 0 THEN 'pass' ELSE 'fail' END AS status FROM n
