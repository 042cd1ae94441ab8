-- Per location and day: valid observations, temperature low, high and mean,
-- and rain and snow totals over one amount for each whole hour (NULL when none reported any).
WITH hourly AS (
  SELECT loc_id, obs_day, max(rain) AS rain, max(snow) AS snow
  FROM valid_obs WHERE obs_ts = date_trunc('hour', obs_ts) GROUP BY loc_id, obs_day, obs_ts
), totals AS (
  SELECT loc_id, obs_day, sum(rain) AS rain_total, sum(snow) AS snow_total FROM hourly GROUP BY loc_id, obs_day
), days AS (
  SELECT loc_id, obs_day, count(*) AS n_obs, count(temp) AS n_temps,
         min(temp) AS temp_low, max(temp) AS temp_high, avg(temp) AS temp_mean
  FROM valid_obs WHERE loc_id IS NOT NULL GROUP BY loc_id, obs_day
)
SELECT days.*, rain_total, snow_total FROM days LEFT JOIN totals USING (loc_id, obs_day)
