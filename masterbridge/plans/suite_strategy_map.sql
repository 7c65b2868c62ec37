-- The level-2 strategy map suite.
SELECT 'strategy_map' AS suite, 'security_id has no nulls' AS check_name, 'Completeness' AS category, CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(v AS BIGINT) AS observed
FROM (SELECT count(*) FILTER (WHERE security_id IS NULL) AS v FROM @map_strategy)
UNION ALL
SELECT 'strategy_map', 'security_id has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT security_id) AS v FROM @map_strategy)
UNION ALL
SELECT 'strategy_map', 'target strategy has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE target_strategy_code IS NULL) AS v FROM @map_strategy)
UNION ALL
SELECT 'strategy_map', 'target description has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE target_strategy_desc IS NULL) AS v FROM @map_strategy)
UNION ALL
SELECT 'strategy_map', 'method within known set', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT strategy_mapping_method) FILTER (WHERE strategy_mapping_method NOT IN ('DIRECT', 'ASSET_CLASS_DEFAULT', 'FALLBACK')) AS v FROM @map_strategy)
