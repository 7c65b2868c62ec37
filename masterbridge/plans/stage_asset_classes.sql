-- Staged class tree: cleaned rows reachable from a root, once per path, with
-- root code and name, name path and computed depth.
WITH RECURSIVE cleaned AS (
  SELECT
    upper(regexp_replace(asset_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS asset_class_code,
    regexp_replace(asset_cls_name, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS asset_class_name,
    regexp_replace(asset_cls_desc, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS asset_class_description,
    upper(regexp_replace(parent_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS parent_class_code,
    CAST(hierarchy_level AS INTEGER) AS hierarchy_level,
    coalesce(upper(regexp_replace(is_active, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) = 'Y', FALSE) AS is_active,
    CAST(create_ts AS TIMESTAMP) AS created_at,
    CAST(modify_ts AS TIMESTAMP) AS updated_at,
    CAST(_loaded_at AS TIMESTAMP) AS loaded_at
  FROM asset_classes
),
tree AS (
  SELECT c.*, c.asset_class_code AS top_level_code, c.asset_class_name AS top_level_name,
         c.asset_class_name AS hierarchy_path, 1 AS resolved_depth
  FROM cleaned c
  WHERE c.parent_class_code IS NULL OR c.parent_class_code = ''
  UNION ALL
  SELECT c.*, t.top_level_code, t.top_level_name,
         t.hierarchy_path || ' > ' || c.asset_class_name, t.resolved_depth + 1
  FROM cleaned c JOIN tree t ON c.parent_class_code = t.asset_class_code
  WHERE t.resolved_depth < 101
)
SELECT asset_class_code, asset_class_name, asset_class_description, parent_class_code,
       hierarchy_level, is_active, top_level_code, top_level_name, hierarchy_path,
       CAST(resolved_depth AS INTEGER) AS resolved_depth, created_at, updated_at, loaded_at
FROM tree
