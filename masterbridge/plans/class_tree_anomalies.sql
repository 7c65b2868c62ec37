-- Codes the flattening drops: walk parent pointers upward until a parent is
-- no class's code (orphan) or the walk returns to a visited code (cycle).
WITH RECURSIVE c AS (
  SELECT upper(regexp_replace(asset_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS code,
         upper(regexp_replace(parent_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS parent
  FROM asset_classes),
known AS (SELECT DISTINCT code FROM c WHERE code IS NOT NULL),
reached AS (SELECT DISTINCT asset_class_code AS code FROM @stage_asset_classes WHERE asset_class_code IS NOT NULL),
dropped AS (
  SELECT code, min(parent) AS parent FROM c
  WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM reached) GROUP BY code),
walk AS (
  SELECT code AS start, parent AS cur, [code] AS seen, 0 AS step FROM dropped
  UNION ALL
  SELECT w.start, d.parent, list_append(w.seen, w.cur), w.step + 1
  FROM walk w JOIN dropped d ON d.code = w.cur
  WHERE NOT list_contains(w.seen, w.cur)),
final AS (SELECT start, arg_max(cur, step) AS cur, arg_max(seen, step) AS seen FROM walk GROUP BY start)
SELECT start AS asset_class_code,
       CASE WHEN list_contains(seen, cur) THEN 'cycle' ELSE 'orphan' END AS reason,
       CASE WHEN list_contains(seen, cur) THEN NULL ELSE cur END AS missing_parent
FROM final
