-- Mart values outside the target's accepted lists.
WITH m AS (SELECT * FROM @build_security_mart)
SELECT 'ASSET_CLASS_CODE' AS column_name, ASSET_CLASS_CODE AS value, count(*) AS rows FROM m
WHERE ASSET_CLASS_CODE NOT IN ('EQD', 'EQI', 'EQEM', 'EQSM', 'EQLG', 'FIG', 'FIC', 'FIM', 'FIHY', 'FIIG', 'FIMB',
  'FIAB', 'FITIP', 'FIIN', 'FIEM', 'AHFN', 'APRE', 'ARET', 'ACOM', 'AINF', 'CASH', 'CONV', 'PREF', 'MLTB', 'OTHR')
GROUP BY 2
UNION ALL
SELECT 'SECURITY_TYPE', SECURITY_TYPE, count(*) FROM m
WHERE SECURITY_TYPE NOT IN ('EQUITY', 'FIXED_INCOME', 'OPTION', 'FUTURE', 'CASH_EQUIV', 'CONVERTIBLE', 'PREFERRED',
  'ALTERNATIVE', 'OTHER') GROUP BY 2
UNION ALL
SELECT 'STATUS', STATUS, count(*) FROM m WHERE STATUS NOT IN ('A', 'I', 'U') GROUP BY 2
UNION ALL
SELECT '_L1_MAPPING_METHOD', _L1_MAPPING_METHOD, count(*) FROM m
WHERE _L1_MAPPING_METHOD NOT IN ('DIRECT', 'PARENT_ROLLUP', 'FALLBACK') GROUP BY 2
