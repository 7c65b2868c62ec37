-- Raw rows with no mart row of the same id.
WITH v AS (SELECT count(*) AS violations FROM securities s
           WHERE NOT EXISTS (SELECT 1 FROM @build_security_mart m WHERE m.SECURITY_ID = s.sec_id))
SELECT violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
