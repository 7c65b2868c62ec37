-- Row counts between layers.
WITH c AS (
  SELECT (SELECT count(*) FROM securities) AS raw, (SELECT count(*) FROM @stage_securities) AS stg,
         (SELECT count(*) FROM @build_security_mart) AS mart, (SELECT count(*) FROM @map_strategy) AS l2
)
SELECT 'stage_securities' AS left_name, 'securities' AS right_name, stg AS left_rows, raw AS right_rows,
       CASE WHEN stg = raw THEN 'pass' ELSE 'fail' END AS status FROM c
UNION ALL SELECT 'build_security_mart', 'securities', mart, raw, CASE WHEN mart = raw THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'build_security_mart', 'stage_securities', mart, stg, CASE WHEN mart = stg THEN 'pass' ELSE 'fail' END FROM c
UNION ALL SELECT 'map_strategy', 'stage_securities', l2, stg, CASE WHEN l2 = stg THEN 'pass' ELSE 'fail' END FROM c
