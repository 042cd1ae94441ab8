-- Landed valid observations and archive lines in one history.
SELECT resp_id, loc_id, city, obs_ts, temp, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, extra, obs_day
FROM valid_obs_extra
UNION ALL
SELECT NULL, NULL, split_part(object_key, '/', 1), obs_ts, temp, feels_like, temp_min, temp_max, pressure,
       humidity, sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, NULL, obs_ts::DATE
FROM (SELECT *, try_cast(regexp_replace(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)([+-]\d{2}:?\d{2}|Z)?$', '\1 \2') AS TIMESTAMP) AS obs_ts FROM archive_obs)
