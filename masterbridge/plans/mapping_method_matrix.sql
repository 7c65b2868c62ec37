-- Mart rows by the level-1 and level-2 rules that fired.
SELECT _L1_MAPPING_METHOD AS l1_method, _L2_MAPPING_METHOD AS l2_method, count(*) AS securities
FROM @build_security_mart GROUP BY 1, 2
