-- The level-1 class map suite.
SELECT 'class_map' AS suite, 'source code has no nulls' AS check_name, 'Completeness' AS category, CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(v AS BIGINT) AS observed
FROM (SELECT count(*) FILTER (WHERE source_asset_class_code IS NULL) AS v FROM @map_asset_class)
UNION ALL
SELECT 'class_map', 'source code has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT source_asset_class_code) AS v FROM @map_asset_class)
UNION ALL
SELECT 'class_map', 'target class has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE target_asset_class IS NULL) AS v FROM @map_asset_class)
UNION ALL
SELECT 'class_map', 'target code has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE target_asset_class_code IS NULL) AS v FROM @map_asset_class)
UNION ALL
SELECT 'class_map', 'method within known set', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT mapping_method) FILTER (WHERE mapping_method NOT IN ('DIRECT', 'PARENT_ROLLUP', 'FALLBACK')) AS v FROM @map_asset_class)
UNION ALL
SELECT 'class_map', 'fallback share at most a fifth', 'Business Rule', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE mapping_method = 'FALLBACK') / count(*) > 0.2 THEN 1 ELSE 0 END AS v FROM @map_asset_class)
