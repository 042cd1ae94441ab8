-- Locations active on the day of the latest run whose latest valid observation
-- up to that run is at least three hours old, or that have none.
WITH last_seen AS (
    SELECT loc_id, max(obs_ts) AS last_obs_ts FROM valid_obs
    WHERE loc_id IS NOT NULL AND obs_ts <= (SELECT max(run_ts) FROM responses)
    GROUP BY loc_id
),
active AS (
    SELECT loc_id, city FROM locations
    WHERE active_from <= (SELECT max(run_ts)::DATE FROM responses)
      AND (active_to IS NULL OR active_to >= (SELECT max(run_ts)::DATE FROM responses))
)
SELECT a.loc_id, a.city, s.last_obs_ts,
       date_diff('second', s.last_obs_ts, (SELECT max(run_ts) FROM responses)) / 3600.0 AS hours_since
FROM active a LEFT JOIN last_seen s ON a.loc_id = s.loc_id
WHERE s.last_obs_ts IS NULL
   OR date_diff('second', s.last_obs_ts, (SELECT max(run_ts) FROM responses)) >= 3 * 3600
