-- Unsound CUSIPs and what they are restored to.
WITH s AS (SELECT DISTINCT security_id, cusip, isin, regexp_replace(cusip, '\A[\s\p{Z}]+|[\s\p{Z}]+\z', '', 'g') AS c,
                  regexp_replace(isin, '\A[\s\p{Z}]+|[\s\p{Z}]+\z', '', 'g') AS i FROM @stage_securities),
m AS (SELECT *, CASE
        WHEN regexp_full_match(c, '[0-9A-Z]{9}') THEN 'trimmed'
        WHEN regexp_full_match(i, '(US|CA)[0-9A-Z]{10}') THEN 'from_isin'
        WHEN regexp_full_match(c, '[0-9A-Z]{1,8}') THEN 'padded'
        WHEN c <> '' THEN 'lost' END AS method
      FROM s WHERE cusip IS NULL OR NOT regexp_full_match(cusip, '[0-9A-Z]{9}'))
SELECT security_id, cusip, isin,
       CASE method WHEN 'trimmed' THEN c WHEN 'from_isin' THEN substr(i, 3, 9) WHEN 'padded' THEN lpad(c, 9, '0') END AS restored_cusip, method
FROM m WHERE method IS NOT NULL
