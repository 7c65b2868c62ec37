-- Staged securities: codes stripped of edge space separators and upper-cased,
-- text stripped, typed dates, decimals and timestamps, decoded status flag.
SELECT
  sec_id AS security_id,
  upper(regexp_replace(cusip_num, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS cusip,
  upper(regexp_replace(isin_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS isin,
  upper(regexp_replace(sedol_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS sedol,
  upper(regexp_replace(ticker_sym, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS ticker,
  regexp_replace(sec_name, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS security_name,
  regexp_replace(coalesce(sec_desc, sec_name), '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS security_description,
  regexp_replace(issuer_name, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS issuer,
  upper(regexp_replace(sec_type_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS security_type_code,
  upper(regexp_replace(asset_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS asset_class_code,
  upper(regexp_replace(sub_asset_cls_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS sub_asset_class_code,
  upper(regexp_replace(sector_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS sector_code,
  upper(regexp_replace(currency_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS currency_iso,
  upper(regexp_replace(country_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS country_iso,
  CAST(maturity_dt AS DATE) AS maturity_date,
  CAST(coupon_rate AS DECIMAL(10,6)) AS coupon_rate,
  CAST(price_amt AS DECIMAL(18,6)) AS latest_price,
  CAST(price_dt AS DATE) AS price_date,
  CAST(mkt_cap_amt AS DECIMAL(20,2)) AS market_cap,
  CASE upper(regexp_replace(status_flag, '\A\p{Zs}+|\p{Zs}+\z', '', 'g'))
    WHEN 'A' THEN TRUE WHEN 'I' THEN FALSE END AS is_active,
  CAST(create_ts AS TIMESTAMP) AS created_at,
  CAST(modify_ts AS TIMESTAMP) AS updated_at,
  CAST(_loaded_at AS TIMESTAMP) AS loaded_at
FROM securities
