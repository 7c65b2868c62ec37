-- Rows loaded after a newer version of the same id.
WITH r AS (
  SELECT DISTINCT sec_id, TRY_CAST(modify_ts AS TIMESTAMP) AS modify_ts, TRY_CAST(_loaded_at AS TIMESTAMP) AS loaded_at
  FROM securities),
k AS (SELECT * FROM r WHERE sec_id IS NOT NULL AND modify_ts IS NOT NULL AND loaded_at IS NOT NULL),
p AS (
  SELECT a.sec_id, a.modify_ts, a.loaded_at, max(b.modify_ts) AS newer_modify_ts
  FROM k a JOIN k b ON a.sec_id = b.sec_id AND b.loaded_at < a.loaded_at
  GROUP BY 1, 2, 3)
SELECT * FROM p WHERE newer_modify_ts > modify_ts
