-- The 25-column target mart: staged rows joined to both maps.
SELECT
  s.security_id AS SECURITY_ID, s.cusip AS CUSIP, s.isin AS ISIN, s.sedol AS SEDOL,
  s.ticker AS TICKER_SYMBOL, s.security_name AS SECURITY_NAME,
  s.security_description AS SECURITY_DESCRIPTION, s.issuer AS ISSUER_NAME,
  m.target_asset_class_code AS ASSET_CLASS_CODE, m.target_asset_class AS ASSET_CLASS,
  l2.target_strategy_code AS STRATEGY_CODE, l2.target_strategy_desc AS STRATEGY_DESCRIPTION,
  CASE WHEN s.security_type_code IN ('EQ', 'EQUITY', 'STK') THEN 'EQUITY'
       WHEN s.security_type_code IN ('FI', 'BOND', 'FIXED') THEN 'FIXED_INCOME'
       WHEN s.security_type_code IN ('OPT', 'OPTION') THEN 'OPTION'
       WHEN s.security_type_code IN ('FUT', 'FUTURE') THEN 'FUTURE'
       WHEN s.security_type_code IN ('CASH', 'MM') THEN 'CASH_EQUIV'
       WHEN s.security_type_code IN ('CONV', 'CONVERT') THEN 'CONVERTIBLE'
       WHEN s.security_type_code IN ('PREF', 'PFD') THEN 'PREFERRED'
       WHEN s.security_type_code IN ('ALT', 'ALTERNATIVE') THEN 'ALTERNATIVE'
       ELSE 'OTHER' END AS SECURITY_TYPE,
  s.currency_iso AS BASE_CURRENCY, s.country_iso AS COUNTRY_CODE,
  s.maturity_date AS MATURITY_DATE, s.coupon_rate AS COUPON_RATE, s.latest_price AS PRICE,
  s.price_date AS PRICE_DATE, s.market_cap AS MARKET_CAP,
  CASE WHEN s.is_active THEN 'A' WHEN NOT s.is_active THEN 'I' ELSE 'U' END AS STATUS,
  m.mapping_method AS _L1_MAPPING_METHOD, l2.strategy_mapping_method AS _L2_MAPPING_METHOD,
  s.asset_class_code AS _SOURCE_ASSET_CLASS_CODE,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _TRANSFORMATION_TS
FROM @stage_securities s
LEFT JOIN @map_asset_class m ON s.asset_class_code = m.source_asset_class_code
LEFT JOIN @map_strategy l2 ON s.security_id = l2.security_id
