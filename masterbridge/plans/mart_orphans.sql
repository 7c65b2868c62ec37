-- Mart rows with no raw row of the same id.
WITH v AS (SELECT count(*) AS violations FROM @build_security_mart m
           WHERE NOT EXISTS (SELECT 1 FROM securities s WHERE s.sec_id = m.SECURITY_ID))
SELECT violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
