-- Every lasting state of every security (remaining ties by full row).
WITH v AS (
  SELECT * FROM (
    SELECT *, TRY_CAST(modify_ts AS TIMESTAMP) AS t, row_number() OVER (PARTITION BY sec_id, TRY_CAST(modify_ts AS TIMESTAMP)
      ORDER BY TRY_CAST(_loaded_at AS TIMESTAMP) DESC NULLS LAST, _loaded_at DESC NULLS LAST, sec_name DESC NULLS LAST, sec_desc DESC NULLS LAST, cusip_num DESC NULLS LAST, isin_code DESC NULLS LAST, sedol_code DESC NULLS LAST, ticker_sym DESC NULLS LAST, sec_type_code DESC NULLS LAST, asset_cls_code DESC NULLS LAST, sub_asset_cls_code DESC NULLS LAST, currency_code DESC NULLS LAST, country_code DESC NULLS LAST, issuer_name DESC NULLS LAST, maturity_dt DESC NULLS LAST, coupon_rate DESC NULLS LAST, price_amt DESC NULLS LAST, price_dt DESC NULLS LAST, mkt_cap_amt DESC NULLS LAST, sector_code DESC NULLS LAST, status_flag DESC NULLS LAST, create_ts DESC NULLS LAST) AS rn
    FROM securities WHERE sec_id IS NOT NULL AND TRY_CAST(modify_ts AS TIMESTAMP) IS NOT NULL)
  WHERE rn = 1),
s AS (SELECT *, lag(t) OVER w IS NOT NULL AND sec_name IS NOT DISTINCT FROM lag(sec_name) OVER w AND sec_desc IS NOT DISTINCT FROM lag(sec_desc) OVER w AND cusip_num IS NOT DISTINCT FROM lag(cusip_num) OVER w AND isin_code IS NOT DISTINCT FROM lag(isin_code) OVER w AND sedol_code IS NOT DISTINCT FROM lag(sedol_code) OVER w AND ticker_sym IS NOT DISTINCT FROM lag(ticker_sym) OVER w AND sec_type_code IS NOT DISTINCT FROM lag(sec_type_code) OVER w AND asset_cls_code IS NOT DISTINCT FROM lag(asset_cls_code) OVER w AND sub_asset_cls_code IS NOT DISTINCT FROM lag(sub_asset_cls_code) OVER w AND currency_code IS NOT DISTINCT FROM lag(currency_code) OVER w AND country_code IS NOT DISTINCT FROM lag(country_code) OVER w AND issuer_name IS NOT DISTINCT FROM lag(issuer_name) OVER w AND maturity_dt IS NOT DISTINCT FROM lag(maturity_dt) OVER w AND coupon_rate IS NOT DISTINCT FROM lag(coupon_rate) OVER w AND price_amt IS NOT DISTINCT FROM lag(price_amt) OVER w AND price_dt IS NOT DISTINCT FROM lag(price_dt) OVER w AND mkt_cap_amt IS NOT DISTINCT FROM lag(mkt_cap_amt) OVER w AND sector_code IS NOT DISTINCT FROM lag(sector_code) OVER w AND status_flag IS NOT DISTINCT FROM lag(status_flag) OVER w AND create_ts IS NOT DISTINCT FROM lag(create_ts) OVER w AS goes_on
      FROM v WINDOW w AS (PARTITION BY sec_id ORDER BY t))
SELECT sec_id, t AS valid_from, lead(t) OVER p AS valid_to, lead(t) OVER p IS NULL AS is_current, sec_name, sec_desc, cusip_num, isin_code, sedol_code, ticker_sym, sec_type_code, asset_cls_code, sub_asset_cls_code, currency_code, country_code, issuer_name, maturity_dt, coupon_rate, price_amt, price_dt, mkt_cap_amt, sector_code, status_flag, create_ts
FROM s WHERE NOT goes_on WINDOW p AS (PARTITION BY sec_id ORDER BY t)
