-- Class crosswalk with declared types: text unchanged, priority as integer.
SELECT source_asset_class_code, source_asset_class_desc, target_asset_class,
       target_asset_class_code, CAST(mapping_priority AS INTEGER) AS mapping_priority
FROM class_crosswalk
