-- Every valid response as a typed observation, with the map of undeclared
-- numeric keys of main and wind (wind wins a key present in both).
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
