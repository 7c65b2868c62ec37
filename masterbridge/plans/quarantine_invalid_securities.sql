-- Raw rows that cannot be staged, with the first reason.
SELECT *, CASE
  WHEN sec_id IS NULL THEN 'null_id'
  WHEN maturity_dt IS NOT NULL AND TRY_CAST(maturity_dt AS DATE) IS NULL THEN 'bad_maturity_dt'
  WHEN price_dt IS NOT NULL AND TRY_CAST(price_dt AS DATE) IS NULL THEN 'bad_price_dt'
  WHEN coupon_rate IS NOT NULL AND TRY_CAST(coupon_rate AS DECIMAL(10,6)) IS NULL THEN 'bad_coupon_rate'
  WHEN price_amt IS NOT NULL AND TRY_CAST(price_amt AS DECIMAL(18,6)) IS NULL THEN 'bad_price_amt'
  WHEN mkt_cap_amt IS NOT NULL AND TRY_CAST(mkt_cap_amt AS DECIMAL(20,2)) IS NULL THEN 'bad_mkt_cap_amt'
  WHEN create_ts IS NOT NULL AND TRY_CAST(create_ts AS TIMESTAMP) IS NULL THEN 'bad_create_ts'
  WHEN modify_ts IS NOT NULL AND TRY_CAST(modify_ts AS TIMESTAMP) IS NULL THEN 'bad_modify_ts'
  WHEN _loaded_at IS NOT NULL AND TRY_CAST(_loaded_at AS TIMESTAMP) IS NULL THEN 'bad__loaded_at'
  END AS reason
FROM securities
WHERE sec_id IS NULL
   OR (maturity_dt IS NOT NULL AND TRY_CAST(maturity_dt AS DATE) IS NULL)
   OR (price_dt IS NOT NULL AND TRY_CAST(price_dt AS DATE) IS NULL)
   OR (coupon_rate IS NOT NULL AND TRY_CAST(coupon_rate AS DECIMAL(10,6)) IS NULL)
   OR (price_amt IS NOT NULL AND TRY_CAST(price_amt AS DECIMAL(18,6)) IS NULL)
   OR (mkt_cap_amt IS NOT NULL AND TRY_CAST(mkt_cap_amt AS DECIMAL(20,2)) IS NULL)
   OR (create_ts IS NOT NULL AND TRY_CAST(create_ts AS TIMESTAMP) IS NULL)
   OR (modify_ts IS NOT NULL AND TRY_CAST(modify_ts AS TIMESTAMP) IS NULL)
   OR (_loaded_at IS NOT NULL AND TRY_CAST(_loaded_at AS TIMESTAMP) IS NULL)
