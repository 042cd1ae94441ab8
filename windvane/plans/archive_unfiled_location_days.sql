-- Active location-days of the archive's days with no line under their file key.
WITH days AS (
    SELECT DISTINCT try_cast(left(date, 10) AS DATE) AS obs_day FROM archive_obs WHERE try_cast(left(date, 10) AS DATE) IS NOT NULL
)
SELECT l.loc_id, d.obs_day, l.city
FROM locations l, days d
WHERE l.active_from <= d.obs_day AND (l.active_to IS NULL OR l.active_to >= d.obs_day)
  AND NOT EXISTS (SELECT 1 FROM archive_obs a
                  WHERE a.object_key = l.city || '/' || l.city || '_' || strftime(d.obs_day, '%Y-%m-%d') || '_temp.parquet')
