-- Staged class codes equal to their upper case.
SELECT count(*) FILTER (WHERE asset_class_code <> upper(asset_class_code)) AS violations,
       CASE WHEN count(*) FILTER (WHERE asset_class_code <> upper(asset_class_code)) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM @stage_securities
