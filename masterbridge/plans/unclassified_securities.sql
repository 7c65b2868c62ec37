-- Feed ids without any current classification.
SELECT sec_id, count(*) AS rows FROM securities
WHERE sec_id IS NOT NULL AND sec_id NOT IN (SELECT sec_id FROM @current_classifications)
GROUP BY sec_id
