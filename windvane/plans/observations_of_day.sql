-- Valid observations whose run time falls on the day before the latest run.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
WHERE obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)
