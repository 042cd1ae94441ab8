-- The five nearest other locations by comparing all pairs, then hourly temperatures against their mean.
WITH placed AS (SELECT * FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
    SELECT a.loc_id, b.loc_id AS neighbour_id,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM placed a JOIN placed b ON a.loc_id <> b.loc_id
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY loc_id ORDER BY km, neighbour_id) <= 5),
hourly AS (
    SELECT loc_id, obs_ts, avg(temp) AS temp FROM valid_obs
    WHERE temp IS NOT NULL AND obs_ts = date_trunc('hour', obs_ts) GROUP BY loc_id, obs_ts
),
around AS (
    SELECT n.loc_id, h.obs_ts, avg(h.temp) AS temp FROM nearest n JOIN hourly h ON h.loc_id = n.neighbour_id GROUP BY ALL
)
SELECT h.loc_id, any_value(l.city) AS city, any_value(f.far_km) AS far_km, count(*) AS n_hours, avg(h.temp - a.temp) AS mean_diff
FROM hourly h JOIN around a USING (loc_id, obs_ts) JOIN locations l USING (loc_id)
JOIN (SELECT loc_id, max(km) AS far_km FROM nearest GROUP BY loc_id) f USING (loc_id)
GROUP BY h.loc_id
