-- The raw securities suite: expected columns, key, volume and status values.
SELECT 'raw_securities' AS suite, x || ' present' AS check_name, 'Schema' AS category,
       CASE WHEN n > 0 THEN 'pass' ELSE 'fail' END AS status, CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS BIGINT) AS observed
FROM (SELECT t.x, (SELECT count(*) FROM information_schema.columns c
                   WHERE c.table_name = 'securities' AND lower(c.column_name) = lower(t.x)) AS n
      FROM (VALUES ('sec_id'), ('sec_name'), ('asset_cls_code'), ('cusip_num'), ('isin_code'), ('sub_asset_cls_code'), ('status_flag')) t(x))
UNION ALL
SELECT 'raw_securities', 'sec_id has no nulls', 'Completeness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE sec_id IS NULL) AS v FROM securities)
UNION ALL
SELECT 'raw_securities', 'sec_id has no repeats', 'Uniqueness', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) - count(DISTINCT sec_id) AS v FROM securities)
UNION ALL
SELECT 'raw_securities', 'volume within bounds', 'Volume', CASE WHEN v BETWEEN 1 AND 100000 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(*) AS v FROM securities)
UNION ALL
SELECT 'raw_securities', 'status_flag within A or I', 'Validity', CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END, CAST(v AS BIGINT)
FROM (SELECT count(DISTINCT status_flag) FILTER (WHERE status_flag NOT IN ('A', 'I')) AS v FROM securities)
