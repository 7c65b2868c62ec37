-- Per unmapped class code, the target class that most of its securities' strategies belong to.
WITH o AS (
  SELECT source_strategy_code, target_asset_class_code FROM (
    SELECT *, row_number() OVER (PARTITION BY source_strategy_code
      ORDER BY mapping_priority NULLS LAST, target_strategy_code NULLS LAST, target_asset_class_code NULLS LAST) AS rn
    FROM @load_strategy_crosswalk WHERE source_strategy_code IS NOT NULL)
  WHERE rn = 1 AND target_asset_class_code IS NOT NULL),
v AS (SELECT DISTINCT s.asset_class_code AS code, s.security_id, o.target_asset_class_code AS target
      FROM @stage_securities s JOIN o ON s.sub_asset_class_code = o.source_strategy_code WHERE s.security_id IS NOT NULL),
n AS (SELECT code, target, count(*) AS backing FROM v GROUP BY 1, 2),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY backing DESC, target) AS rn FROM n) WHERE rn = 1),
w AS (SELECT code, count(DISTINCT security_id) AS with_strategy FROM v GROUP BY 1)
SELECT u.source_asset_class_code, u.reason, b.target AS proposed_target_code, coalesce(b.backing, 0) AS backing, coalesce(w.with_strategy, 0) AS with_strategy
FROM @unmapped_class_codes u LEFT JOIN b ON u.source_asset_class_code = b.code LEFT JOIN w ON u.source_asset_class_code = w.code
WHERE u.source_asset_class_code IS NOT NULL
