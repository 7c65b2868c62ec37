-- Source class codes that fall to the fallback class or have no class row.
SELECT s.asset_class_code AS source_asset_class_code,
       CASE WHEN m.source_asset_class_code IS NULL THEN 'not_in_tree' ELSE 'fallback' END AS reason,
       count(*) AS securities
FROM @stage_securities s
LEFT JOIN @map_asset_class m ON s.asset_class_code = m.source_asset_class_code
WHERE m.source_asset_class_code IS NULL OR m.mapping_method = 'FALLBACK'
GROUP BY 1, 2
