-- Non-null raw keys delivered more than once.
SELECT 'securities' AS table_name, sec_id AS key_value, count(*) AS occurrences
FROM securities WHERE sec_id IS NOT NULL GROUP BY sec_id HAVING count(*) > 1
UNION ALL
SELECT 'asset_classes', asset_cls_code, count(*)
FROM asset_classes WHERE asset_cls_code IS NOT NULL GROUP BY asset_cls_code HAVING count(*) > 1
