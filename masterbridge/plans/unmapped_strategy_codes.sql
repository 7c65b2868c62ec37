-- Staged strategy codes matching no strategy-crosswalk key.
SELECT sub_asset_class_code AS source_strategy_code, count(*) AS securities
FROM @stage_securities
WHERE sub_asset_class_code IS NOT NULL
  AND sub_asset_class_code NOT IN (SELECT source_strategy_code FROM strategy_crosswalk
                                   WHERE source_strategy_code IS NOT NULL)
GROUP BY 1
