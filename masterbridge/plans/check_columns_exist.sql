-- Required raw columns present, names compared ignoring case.
SELECT e.table_name, e.column_name, count(c.column_name) > 0 AS present,
       CASE WHEN count(c.column_name) > 0 THEN 'pass' ELSE 'fail' END AS status
FROM (VALUES ('securities', 'sec_id'), ('securities', 'sec_name'), ('securities', 'asset_cls_code'),
             ('securities', 'cusip_num'), ('securities', 'isin_code'), ('securities', 'sub_asset_cls_code'),
             ('securities', 'status_flag'), ('asset_classes', 'asset_cls_code'),
             ('asset_classes', 'asset_cls_name'), ('asset_classes', 'parent_cls_code'),
             ('asset_classes', 'hierarchy_level')) e(table_name, column_name)
LEFT JOIN information_schema.columns c
  ON c.table_name = e.table_name AND lower(c.column_name) = lower(e.column_name)
GROUP BY e.table_name, e.column_name
