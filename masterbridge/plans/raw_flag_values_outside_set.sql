-- Raw flag values outside their accepted sets, exact text.
SELECT 'securities' AS table_name, 'status_flag' AS column_name, status_flag AS value, count(*) AS rows
FROM securities WHERE status_flag NOT IN ('A', 'I') GROUP BY status_flag
UNION ALL
SELECT 'asset_classes', 'is_active', is_active, count(*)
FROM asset_classes WHERE is_active NOT IN ('Y', 'N') GROUP BY is_active
