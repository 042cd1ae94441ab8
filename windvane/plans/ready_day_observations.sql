-- The day before the latest run, if each core city has a valid observation on it.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
WHERE obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)
  AND (SELECT count(DISTINCT loc_id) FROM valid_obs
       WHERE loc_id IN (7000000, 7000100, 7000200, 7000300)
         AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) = 4
