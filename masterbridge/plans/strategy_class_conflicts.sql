-- Direct strategies that the crosswalk lists under other classes than the security's.
WITH owners AS (
  SELECT target_strategy_code, coalesce(list_sort(list(DISTINCT target_asset_class_code) FILTER (WHERE target_asset_class_code IS NOT NULL)), []) AS classes
  FROM @load_strategy_crosswalk WHERE target_strategy_code IS NOT NULL GROUP BY 1),
d AS (SELECT ASSET_CLASS_CODE, STRATEGY_CODE FROM @build_security_mart WHERE _L2_MAPPING_METHOD = 'DIRECT')
SELECT d.ASSET_CLASS_CODE AS asset_class_code, array_to_string(o.classes, ', ') AS strategy_class_code, d.STRATEGY_CODE AS strategy_code,
       count(*) AS securities
FROM d LEFT JOIN owners o ON d.STRATEGY_CODE = o.target_strategy_code
WHERE NOT coalesce(list_contains(o.classes, d.ASSET_CLASS_CODE), false)
GROUP BY 1, 2, 3
