-- Classification rows with a scheme, scheme normalised and dates typed.
SELECT sec_id, upper(regexp_replace(classification_scheme, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS classification_scheme,
       classification_code, classification_name, CAST(effective_dt AS DATE) AS effective_date,
       CAST(end_dt AS DATE) AS end_date
FROM security_classifications
WHERE sec_id IS NOT NULL AND classification_scheme IS NOT NULL
