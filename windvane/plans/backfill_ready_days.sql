-- Valid observations of the days on which every core city reported.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
WHERE obs_day IN (
    SELECT obs_day FROM valid_obs
    WHERE loc_id IN (7000000, 7000100, 7000200, 7000300)
    GROUP BY obs_day HAVING count(DISTINCT loc_id) = 4)
