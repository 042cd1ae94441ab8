-- Means per location and whole hour over responses and archive rows of cities that one location has.
WITH owners AS (SELECT city, any_value(loc_id) AS loc_id FROM locations GROUP BY city HAVING count(*) = 1),
lines AS (
    SELECT o.loc_id, try_cast(regexp_replace(a.date, '[+-][0-9:]+$', '') AS TIMESTAMP) AS obs_ts, a.*
    FROM (SELECT DISTINCT * FROM archive_obs) a JOIN owners o ON o.city = split_part(a.object_key, '/', 1)
),
every AS (
    SELECT loc_id, obs_ts, temp, speed, gust, clouds, rain, snow FROM valid_obs
    UNION ALL
    SELECT loc_id, obs_ts, temp, speed, gust, clouds, rain, snow FROM lines
)
SELECT loc_id, obs_ts, count(*) AS n_obs, avg(temp) AS temp, avg(speed) AS speed, avg(gust) AS gust,
    avg(clouds) AS clouds, avg(rain) AS rain, avg(snow) AS snow
FROM every WHERE loc_id IS NOT NULL AND obs_ts = date_trunc('hour', obs_ts) GROUP BY loc_id, obs_ts
