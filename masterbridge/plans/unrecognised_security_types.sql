-- Staged type codes the mart recodes to OTHER.
SELECT security_type_code, count(*) AS securities
FROM @stage_securities
WHERE security_type_code IS NULL OR security_type_code NOT IN
  ('EQ', 'EQUITY', 'STK', 'FI', 'BOND', 'FIXED', 'OPT', 'OPTION', 'FUT', 'FUTURE', 'CASH', 'MM',
   'CONV', 'CONVERT', 'PREF', 'PFD', 'ALT', 'ALTERNATIVE')
GROUP BY 1
