-- Location-stamps with two or more valid observations.
SELECT loc_id, obs_ts, count(*) AS n_obs, count(DISTINCT temp) AS n_temps
FROM valid_obs WHERE loc_id IS NOT NULL
GROUP BY loc_id, obs_ts HAVING count(*) >= 2
