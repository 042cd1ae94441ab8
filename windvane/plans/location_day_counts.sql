-- Valid observations and distinct whole hours per location and day.
SELECT loc_id, obs_day, count(*) AS n_obs,
       count(DISTINCT obs_ts) FILTER (WHERE obs_ts = date_trunc('hour', obs_ts)) AS n_hours
FROM valid_obs WHERE loc_id IS NOT NULL GROUP BY loc_id, obs_day
