-- Strategy crosswalk with declared types: text unchanged, priority as integer.
SELECT source_strategy_code, source_strategy_desc, target_asset_class_code,
       target_strategy_code, target_strategy_desc, CAST(mapping_priority AS INTEGER) AS mapping_priority
FROM strategy_crosswalk
