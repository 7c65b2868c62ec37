-- Share of level-1 mappings from the fallback tier, at most 0.2.
WITH v AS (SELECT count(*) AS total, count(*) FILTER (WHERE mapping_method = 'FALLBACK') AS fallback FROM @map_asset_class)
SELECT total, fallback, CASE WHEN total = 0 THEN NULL ELSE fallback::DOUBLE / total END AS share,
       CASE WHEN total > 0 AND fallback::DOUBLE / total > 0.2 THEN 'fail' ELSE 'pass' END AS status
FROM v
