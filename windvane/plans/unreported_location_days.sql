-- Active location-days of the run span with no valid observation.
WITH days AS (
    SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE AS obs_day FROM responses
)
SELECT l.loc_id, d.obs_day, l.city
FROM locations l, days d
WHERE l.active_from <= d.obs_day AND (l.active_to IS NULL OR l.active_to >= d.obs_day)
  AND NOT EXISTS (SELECT 1 FROM valid_obs v WHERE v.loc_id = l.loc_id AND v.obs_day = d.obs_day)
