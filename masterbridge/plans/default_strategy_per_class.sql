-- Default strategy of each target class: lowest priority, then strategy code.
SELECT target_asset_class_code, target_strategy_code, target_strategy_desc, mapping_priority
FROM (
  SELECT *, row_number() OVER (PARTITION BY target_asset_class_code
    ORDER BY mapping_priority ASC NULLS LAST, target_strategy_code ASC NULLS LAST,
             target_strategy_desc ASC NULLS LAST) AS rn
  FROM @load_strategy_crosswalk
  WHERE target_asset_class_code IS NOT NULL
)
WHERE rn = 1
