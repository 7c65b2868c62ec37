-- Level-1 class map: DIRECT on the class code, else PARENT_ROLLUP on the
-- root's code, else FALLBACK.
WITH per_code AS (
  SELECT asset_class_code, asset_class_name, top_level_code, top_level_name, hierarchy_path
  FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_class_code
      ORDER BY asset_class_name ASC NULLS LAST, top_level_code ASC NULLS LAST,
               top_level_name ASC NULLS LAST, hierarchy_path ASC NULLS LAST) AS rn
    FROM @stage_asset_classes
  ) WHERE rn = 1
),
best AS (SELECT * FROM @winning_class_crosswalk_rows)
SELECT
  p.asset_class_code AS source_asset_class_code,
  p.asset_class_name AS source_asset_class_name,
  p.top_level_code AS source_top_level_code,
  p.top_level_name AS source_top_level_name,
  p.hierarchy_path AS source_hierarchy_path,
  CASE WHEN d.source_asset_class_code IS NOT NULL THEN d.target_asset_class
       WHEN r.source_asset_class_code IS NOT NULL THEN r.target_asset_class
       ELSE 'Other / Unclassified' END AS target_asset_class,
  CASE WHEN d.source_asset_class_code IS NOT NULL THEN d.target_asset_class_code
       WHEN r.source_asset_class_code IS NOT NULL THEN r.target_asset_class_code
       ELSE 'OTHR' END AS target_asset_class_code,
  CASE WHEN d.source_asset_class_code IS NOT NULL THEN 'DIRECT'
       WHEN r.source_asset_class_code IS NOT NULL THEN 'PARENT_ROLLUP'
       ELSE 'FALLBACK' END AS mapping_method,
  CAST(CASE WHEN d.source_asset_class_code IS NOT NULL THEN d.mapping_priority
       WHEN r.source_asset_class_code IS NOT NULL THEN r.mapping_priority
       ELSE 99 END AS INTEGER) AS mapping_priority,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS mapped_at
FROM per_code p
LEFT JOIN best d ON p.asset_class_code = d.source_asset_class_code
LEFT JOIN best r ON p.top_level_code = r.source_asset_class_code
