-- Classifications with no end date.
SELECT DISTINCT sec_id, classification_scheme, classification_code, classification_name, effective_date
FROM @classification_rows WHERE end_date IS NULL
