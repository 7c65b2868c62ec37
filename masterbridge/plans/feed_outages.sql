-- Times without a delivery that are longer than a day.
WITH l AS (
  SELECT DISTINCT 'securities' AS source_name, CAST(_loaded_at AS TIMESTAMP) AS t FROM securities
  UNION SELECT 'asset_classes', CAST(_loaded_at AS TIMESTAMP) FROM asset_classes
  UNION SELECT 'security_classifications', CAST(_loaded_at AS TIMESTAMP) FROM security_classifications),
g AS (SELECT source_name, t AS last_load, lead(t) OVER (PARTITION BY source_name ORDER BY t) AS next_load FROM l WHERE t IS NOT NULL),
h AS (SELECT *, date_diff('microsecond', last_load, next_load) / 3600000000.0 AS hours FROM g)
SELECT source_name, last_load, next_load, CAST(hours AS DOUBLE) AS hours, CASE WHEN hours > 48 THEN 'error' ELSE 'warn' END AS status
FROM h WHERE hours > 24
