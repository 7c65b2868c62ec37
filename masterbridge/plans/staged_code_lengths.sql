-- Staged currency codes of three characters and country codes of two.
WITH v AS (SELECT count(*) FILTER (WHERE currency_iso IS NOT NULL AND length(currency_iso) <> 3) AS a,
                  count(*) FILTER (WHERE country_iso IS NOT NULL AND length(country_iso) <> 2) AS b
           FROM @stage_securities)
SELECT 'currency_iso' AS column_name, 3 AS expected_length, a AS violations,
       CASE WHEN a = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
UNION ALL SELECT 'country_iso', 2, b, CASE WHEN b = 0 THEN 'pass' ELSE 'fail' END FROM v
