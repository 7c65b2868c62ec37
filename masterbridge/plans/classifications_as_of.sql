-- Classifications valid on 2026-06-30, both ends inclusive.
SELECT DISTINCT * FROM @classification_rows
WHERE effective_date IS NOT NULL AND effective_date <= DATE '2026-06-30'
  AND (end_date IS NULL OR end_date >= DATE '2026-06-30')
