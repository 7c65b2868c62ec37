-- Raw feed volume within 1 to 100000 rows.
SELECT count(*) AS row_count, CAST(1 AS BIGINT) AS lo, CAST(100000 AS BIGINT) AS hi,
       CASE WHEN count(*) BETWEEN 1 AND 100000 THEN 'pass' ELSE 'fail' END AS status
FROM securities
