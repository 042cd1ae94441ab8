-- Each hour between a location's first and last; unknown values from the nearest known ones, by looking at all pairs.
WITH known AS (
    SELECT loc_id, obs_ts, count(*) AS n_obs, avg(temp) AS temp, avg(pressure) AS pressure, avg(humidity) AS humidity, avg(speed) AS speed
    FROM valid_obs WHERE loc_id IS NOT NULL AND obs_ts = date_trunc('hour', obs_ts) GROUP BY loc_id, obs_ts
),
hours AS (
    SELECT loc_id, unnest(generate_series(min(obs_ts), max(obs_ts), INTERVAL 1 HOUR)) AS obs_ts FROM known GROUP BY loc_id
),
long AS (
    SELECT loc_id, obs_ts, measure, value
    FROM (SELECT loc_id, obs_ts, temp, pressure, humidity, speed FROM known)
    UNPIVOT (value FOR measure IN (temp, pressure, humidity, speed))
),
around AS (
    SELECT h.loc_id, h.obs_ts, l.measure,
        arg_max(l.value, l.obs_ts) FILTER (l.obs_ts <= h.obs_ts) AS v0, max(l.obs_ts) FILTER (l.obs_ts <= h.obs_ts) AS t0,
        arg_min(l.value, l.obs_ts) FILTER (l.obs_ts >= h.obs_ts) AS v1, min(l.obs_ts) FILTER (l.obs_ts >= h.obs_ts) AS t1
    FROM hours h JOIN long l USING (loc_id) GROUP BY ALL
),
filled AS (
    SELECT loc_id, obs_ts, measure,
        CASE WHEN t0 = t1 THEN v0 ELSE v0 + (v1 - v0) * epoch(obs_ts - t0) / epoch(t1 - t0) END AS value
    FROM around
)
SELECT h.loc_id, h.obs_ts, coalesce(any_value(k.n_obs), 0) AS n_obs,
    max(value) FILTER (measure = 'temp') AS temp, max(value) FILTER (measure = 'pressure') AS pressure,
    max(value) FILTER (measure = 'humidity') AS humidity, max(value) FILTER (measure = 'speed') AS speed
FROM hours h LEFT JOIN known k USING (loc_id, obs_ts) LEFT JOIN filled f USING (loc_id, obs_ts)
GROUP BY h.loc_id, h.obs_ts
