-- Valid observations of the hour of the latest run.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
WHERE obs_ts >= (SELECT date_trunc('hour', max(run_ts)) FROM responses)
  AND obs_ts < (SELECT date_trunc('hour', max(run_ts)) + INTERVAL 1 HOUR FROM responses)
