-- Every raw spelling of each classification scheme.
WITH r AS (SELECT classification_scheme AS raw_scheme, upper(regexp_replace(classification_scheme, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS classification_scheme,
                  count(*) AS rows FROM security_classifications WHERE classification_scheme IS NOT NULL GROUP BY 1)
SELECT raw_scheme, classification_scheme, count(*) OVER (PARTITION BY classification_scheme) AS spellings, rows,
       raw_scheme <> classification_scheme AS needs_fix
FROM r
