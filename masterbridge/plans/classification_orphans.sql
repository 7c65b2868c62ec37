-- Classification ids no securities row carries.
SELECT c.sec_id, count(*) AS rows
FROM security_classifications c
WHERE c.sec_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM securities s WHERE s.sec_id = c.sec_id)
GROUP BY c.sec_id
