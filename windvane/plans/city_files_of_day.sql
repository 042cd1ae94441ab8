-- The rows of a day's files, with the key of each file and the run time as text.
SELECT coalesce(l.city, v.city) || '/' || coalesce(l.city, v.city) || '_2026-03-08_temp.parquet' AS object_key,
    strftime(obs_ts, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(obs_ts) % 1000000 = 0 THEN '' ELSE strftime(obs_ts, '.%f') END || '+00:00' AS date,
    temp, feels_like, temp_min, temp_max, pressure, humidity, sea_level, grnd_level, speed, deg, gust, clouds, rain, snow
FROM valid_obs v LEFT JOIN locations l USING (loc_id) WHERE obs_day = DATE '2026-03-08'
