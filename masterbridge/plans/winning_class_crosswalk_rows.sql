-- The row each class-crosswalk key maps by, with the key's row count.
SELECT source_asset_class_code, source_asset_class_desc, target_asset_class,
       target_asset_class_code, mapping_priority, duplicates
FROM (
  SELECT *, count(*) OVER (PARTITION BY source_asset_class_code) AS duplicates,
         row_number() OVER (PARTITION BY source_asset_class_code
           ORDER BY mapping_priority ASC NULLS LAST, target_asset_class_code ASC NULLS LAST,
                    target_asset_class ASC NULLS LAST) AS rn
  FROM @load_class_crosswalk
  WHERE source_asset_class_code IS NOT NULL
)
WHERE rn = 1
