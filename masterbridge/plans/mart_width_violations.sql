-- Mart text longer than the contract's declared widths.
WITH m AS (SELECT * FROM @build_security_mart)
SELECT 'SECURITY_ID' AS column_name, 50 AS width, CAST(max(length(SECURITY_ID)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(SECURITY_ID) > 50) AS violations FROM m
UNION ALL SELECT 'CUSIP' AS column_name, 9 AS width, CAST(max(length(CUSIP)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(CUSIP) > 9) AS violations FROM m
UNION ALL SELECT 'ISIN' AS column_name, 12 AS width, CAST(max(length(ISIN)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(ISIN) > 12) AS violations FROM m
UNION ALL SELECT 'SEDOL' AS column_name, 7 AS width, CAST(max(length(SEDOL)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(SEDOL) > 7) AS violations FROM m
UNION ALL SELECT 'TICKER_SYMBOL' AS column_name, 20 AS width, CAST(max(length(TICKER_SYMBOL)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(TICKER_SYMBOL) > 20) AS violations FROM m
UNION ALL SELECT 'SECURITY_NAME' AS column_name, 100 AS width, CAST(max(length(SECURITY_NAME)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(SECURITY_NAME) > 100) AS violations FROM m
UNION ALL SELECT 'SECURITY_DESCRIPTION' AS column_name, 255 AS width, CAST(max(length(SECURITY_DESCRIPTION)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(SECURITY_DESCRIPTION) > 255) AS violations FROM m
UNION ALL SELECT 'ISSUER_NAME' AS column_name, 100 AS width, CAST(max(length(ISSUER_NAME)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(ISSUER_NAME) > 100) AS violations FROM m
UNION ALL SELECT 'ASSET_CLASS_CODE' AS column_name, 10 AS width, CAST(max(length(ASSET_CLASS_CODE)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(ASSET_CLASS_CODE) > 10) AS violations FROM m
UNION ALL SELECT 'ASSET_CLASS' AS column_name, 100 AS width, CAST(max(length(ASSET_CLASS)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(ASSET_CLASS) > 100) AS violations FROM m
UNION ALL SELECT 'STRATEGY_CODE' AS column_name, 20 AS width, CAST(max(length(STRATEGY_CODE)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(STRATEGY_CODE) > 20) AS violations FROM m
UNION ALL SELECT 'STRATEGY_DESCRIPTION' AS column_name, 255 AS width, CAST(max(length(STRATEGY_DESCRIPTION)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(STRATEGY_DESCRIPTION) > 255) AS violations FROM m
UNION ALL SELECT 'SECURITY_TYPE' AS column_name, 20 AS width, CAST(max(length(SECURITY_TYPE)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(SECURITY_TYPE) > 20) AS violations FROM m
UNION ALL SELECT 'BASE_CURRENCY' AS column_name, 3 AS width, CAST(max(length(BASE_CURRENCY)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(BASE_CURRENCY) > 3) AS violations FROM m
UNION ALL SELECT 'COUNTRY_CODE' AS column_name, 2 AS width, CAST(max(length(COUNTRY_CODE)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(COUNTRY_CODE) > 2) AS violations FROM m
UNION ALL SELECT 'STATUS' AS column_name, 1 AS width, CAST(max(length(STATUS)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(STATUS) > 1) AS violations FROM m
UNION ALL SELECT '_L1_MAPPING_METHOD' AS column_name, 20 AS width, CAST(max(length(_L1_MAPPING_METHOD)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(_L1_MAPPING_METHOD) > 20) AS violations FROM m
UNION ALL SELECT '_L2_MAPPING_METHOD' AS column_name, 20 AS width, CAST(max(length(_L2_MAPPING_METHOD)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(_L2_MAPPING_METHOD) > 20) AS violations FROM m
UNION ALL SELECT '_SOURCE_ASSET_CLASS_CODE' AS column_name, 50 AS width, CAST(max(length(_SOURCE_ASSET_CLASS_CODE)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(_SOURCE_ASSET_CLASS_CODE) > 50) AS violations FROM m
