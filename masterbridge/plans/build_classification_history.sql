-- The best valid classification between any two days on which one starts or ends; equal neighbours are one period.
WITH c AS (
  SELECT DISTINCT sec_id, upper(regexp_replace(classification_scheme, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS scheme,
         classification_code AS code, classification_name AS name, CAST(effective_dt AS DATE) AS since,
         CAST(end_dt AS DATE) AS until, TRY_CAST(_loaded_at AS TIMESTAMP) AS loaded
  FROM security_classifications
  WHERE sec_id IS NOT NULL AND classification_scheme IS NOT NULL AND effective_dt IS NOT NULL AND (end_dt IS NULL OR CAST(end_dt AS DATE) >= CAST(effective_dt AS DATE))
), edges AS (
  SELECT sec_id, scheme, since AS day FROM c UNION SELECT sec_id, scheme, CAST(until + 1 AS DATE) FROM c WHERE until IS NOT NULL
), steps AS (
  SELECT *, lead(day) OVER (PARTITION BY sec_id, scheme ORDER BY day) AS following FROM edges
), best AS (
  SELECT sec_id, scheme, day, following, code, name
  FROM steps JOIN c USING (sec_id, scheme)
  WHERE since <= day AND (until IS NULL OR until >= day)
  QUALIFY row_number() OVER (PARTITION BY sec_id, scheme, day ORDER BY since DESC, loaded DESC NULLS LAST, code NULLS LAST, name NULLS LAST) = 1
), marked AS (
  SELECT *, CASE WHEN lag(following) OVER w = day AND lag(code) OVER w IS NOT DISTINCT FROM code AND lag(name) OVER w IS NOT DISTINCT FROM name THEN 0 ELSE 1 END AS new
  FROM best WINDOW w AS (PARTITION BY sec_id, scheme ORDER BY day)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY sec_id, scheme ORDER BY day) AS run FROM marked
)
SELECT sec_id, scheme AS classification_scheme, min(day) AS valid_from,
       CASE WHEN count(following) = count(*) THEN CAST(max(following) - 1 AS DATE) END AS valid_to,
       any_value(code) AS classification_code, any_value(name) AS classification_name
FROM numbered GROUP BY sec_id, scheme, run
