-- The raw asset-class suite: expected columns, key and active flags.
SELECT 'raw_asset_classes' AS suite, x || ' present' AS check_name, 'Schema' AS category,
       CASE WHEN n > 0 THEN 'pass' ELSE 'fail' END AS status, CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS BIGINT) AS observed
FROM (SELECT t.x, (SELECT count(*) FROM information_schema.columns c
                   WHERE c.table_name = 'asset_classes' AND lower(c.column_name) = lower(t.x)) AS n
      FROM (VALUES ('asset_cls_code'), ('asset_cls_name'), ('parent_cls_code'), ('hierarchy_level')) t(x))
UNION ALL
SELECT 'raw_asset_classes', 'asset_cls_code has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE asset_cls_code IS NULL) AS v FROM asset_classes)
UNION ALL
SELECT 'raw_asset_classes', 'asset_cls_code has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT asset_cls_code) AS v FROM asset_classes)
UNION ALL
SELECT 'raw_asset_classes', 'is_active within Y or N', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT is_active) FILTER (WHERE is_active NOT IN ('Y', 'N')) AS v FROM asset_classes)
