-- Declared levels that disagree with the computed depth.
SELECT DISTINCT asset_class_code, hierarchy_level, resolved_depth
FROM @stage_asset_classes
WHERE hierarchy_level IS NULL OR hierarchy_level <> resolved_depth
