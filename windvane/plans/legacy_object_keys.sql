-- Per-city file key of every location active on the day before the latest run.
WITH d AS (SELECT max(run_ts)::DATE - 1 AS day FROM responses)
SELECT loc_id, city, city || '/' || city || '_' || strftime((SELECT day FROM d), '%Y-%m-%d') || '_temp.parquet' AS object_key
FROM locations
WHERE active_from <= (SELECT day FROM d) AND (active_to IS NULL OR active_to >= (SELECT day FROM d))
