-- Age in hours of each source's newest load at 2027-01-01 00:00, with status.
WITH n AS (
  SELECT 'securities' AS source_name, max(CAST(_loaded_at AS TIMESTAMP)) AS newest FROM securities
  UNION ALL SELECT 'asset_classes', max(CAST(_loaded_at AS TIMESTAMP)) FROM asset_classes
  UNION ALL SELECT 'security_classifications', max(CAST(_loaded_at AS TIMESTAMP)) FROM security_classifications),
a AS (SELECT source_name, newest,
             date_diff('microsecond', newest, TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 AS age FROM n)
SELECT source_name, newest AS newest_loaded_at, CAST(age AS DOUBLE) AS age_hours,
       CASE WHEN newest IS NULL OR age > 48 THEN 'error' WHEN age > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
