-- Streamed master: the newest delivered version of every non-null sec_id (remaining ties by full row).
SELECT sec_id, sec_name, sec_desc, cusip_num, isin_code, sedol_code, ticker_sym, sec_type_code, asset_cls_code, sub_asset_cls_code, currency_code, country_code, issuer_name, maturity_dt, coupon_rate, price_amt, price_dt, mkt_cap_amt, sector_code, status_flag, create_ts, modify_ts, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sec_id ORDER BY TRY_CAST(modify_ts AS TIMESTAMP) DESC NULLS LAST, TRY_CAST(_loaded_at AS TIMESTAMP) DESC NULLS LAST, sec_id DESC NULLS LAST, sec_name DESC NULLS LAST, sec_desc DESC NULLS LAST, cusip_num DESC NULLS LAST, isin_code DESC NULLS LAST, sedol_code DESC NULLS LAST, ticker_sym DESC NULLS LAST, sec_type_code DESC NULLS LAST, asset_cls_code DESC NULLS LAST, sub_asset_cls_code DESC NULLS LAST, currency_code DESC NULLS LAST, country_code DESC NULLS LAST, issuer_name DESC NULLS LAST, maturity_dt DESC NULLS LAST, coupon_rate DESC NULLS LAST, price_amt DESC NULLS LAST, price_dt DESC NULLS LAST, mkt_cap_amt DESC NULLS LAST, sector_code DESC NULLS LAST, status_flag DESC NULLS LAST, create_ts DESC NULLS LAST, modify_ts DESC NULLS LAST, _loaded_at DESC NULLS LAST) AS rn
  FROM securities WHERE sec_id IS NOT NULL)
WHERE rn = 1
