-- Level-2 strategy map: one row per security id, the best candidate among
-- DIRECT strategy matches, the class default, and the fallback strategy.
WITH s AS (SELECT security_id, asset_class_code, sub_asset_class_code FROM @stage_securities),
m AS (SELECT source_asset_class_code, target_asset_class_code FROM @map_asset_class),
x AS (SELECT * FROM @load_strategy_crosswalk WHERE source_strategy_code IS NOT NULL),
d AS (SELECT * FROM @default_strategy_per_class),
j AS (
  SELECT s.*, m.source_asset_class_code IS NOT NULL AS has_class, m.target_asset_class_code AS m_code,
         x.source_strategy_code IS NOT NULL AS has_strategy, x.target_strategy_code AS x_code,
         x.target_strategy_desc AS x_desc, x.mapping_priority AS x_prio,
         d.target_asset_class_code IS NOT NULL AS has_default, d.target_strategy_code AS d_code,
         d.target_strategy_desc AS d_desc
  FROM s
  LEFT JOIN m ON s.asset_class_code = m.source_asset_class_code
  LEFT JOIN x ON s.sub_asset_class_code = x.source_strategy_code
  LEFT JOIN d ON m.target_asset_class_code = d.target_asset_class_code
),
c AS (
  SELECT security_id,
    asset_class_code AS source_asset_class_code,
    sub_asset_class_code AS source_strategy_code,
    CASE WHEN has_strategy OR has_default THEN m_code ELSE coalesce(m_code, 'OTHR') END AS target_asset_class_code,
    CASE WHEN has_strategy THEN x_code WHEN has_default THEN d_code ELSE 'OTHR_DEF' END AS target_strategy_code,
    CASE WHEN has_strategy THEN x_desc WHEN has_default THEN d_desc ELSE 'Other - Unclassified' END AS target_strategy_desc,
    CASE WHEN has_strategy THEN 'DIRECT' WHEN has_default THEN 'ASSET_CLASS_DEFAULT' ELSE 'FALLBACK' END AS strategy_mapping_method,
    CAST(CASE WHEN has_strategy THEN x_prio ELSE 99 END AS INTEGER) AS mapping_priority
  FROM j
  WHERE NOT has_strategy OR has_class
)
SELECT security_id, source_asset_class_code, source_strategy_code, target_asset_class_code,
       target_strategy_code, target_strategy_desc, strategy_mapping_method, mapping_priority,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS mapped_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id
    ORDER BY mapping_priority ASC NULLS LAST, target_strategy_code ASC NULLS LAST,
             target_strategy_desc ASC NULLS LAST, target_asset_class_code ASC NULLS LAST,
             source_asset_class_code ASC NULLS LAST, source_strategy_code ASC NULLS LAST) AS rn
  FROM c
) WHERE rn = 1
