-- Ids whose newest versions tie on both times but differ.
WITH a AS (
  SELECT DISTINCT sec_id, TRY_CAST(modify_ts AS TIMESTAMP) AS modify_ts, TRY_CAST(_loaded_at AS TIMESTAMP) AS loaded_at,
    sec_name, sec_desc, cusip_num, isin_code, sedol_code, ticker_sym, sec_type_code, asset_cls_code, sub_asset_cls_code, currency_code, country_code, issuer_name, maturity_dt, coupon_rate, price_amt, price_dt, mkt_cap_amt, sector_code, status_flag, create_ts
  FROM (SELECT * FROM securities UNION ALL BY NAME SELECT * FROM securities_resent) WHERE sec_id IS NOT NULL),
n AS (SELECT *, rank() OVER (PARTITION BY sec_id ORDER BY modify_ts DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rk FROM a)
SELECT sec_id, modify_ts, loaded_at, count(*) AS versions, list_filter([
    CASE WHEN count(DISTINCT asset_cls_code) + CAST(count(asset_cls_code) < count(*) AS INT) > 1 THEN 'asset_cls_code' END,
    CASE WHEN count(DISTINCT country_code) + CAST(count(country_code) < count(*) AS INT) > 1 THEN 'country_code' END,
    CASE WHEN count(DISTINCT coupon_rate) + CAST(count(coupon_rate) < count(*) AS INT) > 1 THEN 'coupon_rate' END,
    CASE WHEN count(DISTINCT create_ts) + CAST(count(create_ts) < count(*) AS INT) > 1 THEN 'create_ts' END,
    CASE WHEN count(DISTINCT currency_code) + CAST(count(currency_code) < count(*) AS INT) > 1 THEN 'currency_code' END,
    CASE WHEN count(DISTINCT cusip_num) + CAST(count(cusip_num) < count(*) AS INT) > 1 THEN 'cusip_num' END,
    CASE WHEN count(DISTINCT isin_code) + CAST(count(isin_code) < count(*) AS INT) > 1 THEN 'isin_code' END,
    CASE WHEN count(DISTINCT issuer_name) + CAST(count(issuer_name) < count(*) AS INT) > 1 THEN 'issuer_name' END,
    CASE WHEN count(DISTINCT maturity_dt) + CAST(count(maturity_dt) < count(*) AS INT) > 1 THEN 'maturity_dt' END,
    CASE WHEN count(DISTINCT mkt_cap_amt) + CAST(count(mkt_cap_amt) < count(*) AS INT) > 1 THEN 'mkt_cap_amt' END,
    CASE WHEN count(DISTINCT price_amt) + CAST(count(price_amt) < count(*) AS INT) > 1 THEN 'price_amt' END,
    CASE WHEN count(DISTINCT price_dt) + CAST(count(price_dt) < count(*) AS INT) > 1 THEN 'price_dt' END,
    CASE WHEN count(DISTINCT sec_desc) + CAST(count(sec_desc) < count(*) AS INT) > 1 THEN 'sec_desc' END,
    CASE WHEN count(DISTINCT sec_name) + CAST(count(sec_name) < count(*) AS INT) > 1 THEN 'sec_name' END,
    CASE WHEN count(DISTINCT sec_type_code) + CAST(count(sec_type_code) < count(*) AS INT) > 1 THEN 'sec_type_code' END,
    CASE WHEN count(DISTINCT sector_code) + CAST(count(sector_code) < count(*) AS INT) > 1 THEN 'sector_code' END,
    CASE WHEN count(DISTINCT sedol_code) + CAST(count(sedol_code) < count(*) AS INT) > 1 THEN 'sedol_code' END,
    CASE WHEN count(DISTINCT status_flag) + CAST(count(status_flag) < count(*) AS INT) > 1 THEN 'status_flag' END,
    CASE WHEN count(DISTINCT sub_asset_cls_code) + CAST(count(sub_asset_cls_code) < count(*) AS INT) > 1 THEN 'sub_asset_cls_code' END,
    CASE WHEN count(DISTINCT ticker_sym) + CAST(count(ticker_sym) < count(*) AS INT) > 1 THEN 'ticker_sym' END], lambda x: x IS NOT NULL) AS differing_columns
FROM n WHERE rk = 1 GROUP BY 1, 2, 3 HAVING count(*) > 1
