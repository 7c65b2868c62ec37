-- Mart securities and active ones by target class and strategy.
SELECT ASSET_CLASS_CODE AS asset_class_code, STRATEGY_CODE AS strategy_code, count(*) AS securities,
       count(*) FILTER (WHERE STATUS = 'A') AS active
FROM @build_security_mart GROUP BY 1, 2
