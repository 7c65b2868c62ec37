-- Rows and distinct ids per load hour.
SELECT date_trunc('hour', CAST(_loaded_at AS TIMESTAMP)) AS hour_start, count(*) AS rows,
       count(DISTINCT sec_id) AS distinct_ids
FROM securities WHERE _loaded_at IS NOT NULL GROUP BY 1
