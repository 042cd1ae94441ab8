-- Every valid observation with plain columns only.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, obs_day
FROM valid_obs
