-- Every archive line in the observation layout.
SELECT split_part(object_key, '/', 1) AS city, obs_ts, temp, feels_like, temp_min, temp_max, pressure,
       humidity, sea_level, grnd_level, speed, deg, gust, clouds, rain, snow, obs_ts::DATE AS obs_day
FROM (SELECT *, try_cast(regexp_replace(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)([+-]\d{2}:?\d{2}|Z)?$', '\1 \2') AS TIMESTAMP) AS obs_ts FROM archive_obs)
