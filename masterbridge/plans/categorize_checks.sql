-- Quality category of each reported check.
SELECT runner, check_name,
  max(CASE WHEN runner = 'declared' THEN
        CASE WHEN lower(check_name) LIKE '%unique%' THEN 'Uniqueness'
             WHEN lower(check_name) LIKE '%not\_null%' ESCAPE '\' THEN 'Completeness'
             WHEN lower(check_name) LIKE '%accepted\_values%' ESCAPE '\' THEN 'Validity'
             WHEN lower(check_name) LIKE '%equal\_rowcount%' ESCAPE '\' OR lower(check_name) LIKE '%reconciliation%' THEN 'Reconciliation'
             WHEN lower(check_name) LIKE '%relationship%' THEN 'Referential Integrity'
             WHEN lower(check_name) LIKE '%expression%' THEN 'Business Rule'
             ELSE 'Other' END
      ELSE check_category END) AS category
FROM test_results GROUP BY runner, check_name
