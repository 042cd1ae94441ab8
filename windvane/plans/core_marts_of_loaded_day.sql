-- The three marts of the day before the latest run, stacked with a mart label,
-- when the run log holds a successful staging load of that day.
WITH d AS (SELECT max(run_ts)::DATE - 1 AS day FROM responses),
wide AS (
    SELECT v.obs_ts AS date,
           v.temp AS t1, b.temp AS t2, s.temp AS t3, k.temp AS t4,
           v.speed AS w1, b.speed AS w2, s.speed AS w3, k.speed AS w4,
           v.clouds AS c1, b.clouds AS c2, s.clouds AS c3, k.clouds AS c4
    FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000 AND obs_day = (SELECT day FROM d)) v
    JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100 AND obs_day = (SELECT day FROM d)) b USING (obs_ts)
    JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200 AND obs_day = (SELECT day FROM d)) s USING (obs_ts)
    JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300 AND obs_day = (SELECT day FROM d)) k USING (obs_ts)
    WHERE EXISTS (SELECT 1 FROM run_log WHERE job = 'staging' AND state = 'success' AND obs_day = (SELECT day FROM d))
)
SELECT 'temp' AS mart, date, t1::DOUBLE AS valmora, t2::DOUBLE AS brenik, t3::DOUBLE AS saint_aurelle, t4::DOUBLE AS kestrow FROM wide
UNION ALL
SELECT 'wind', date, w1::DOUBLE, w2::DOUBLE, w3::DOUBLE, w4::DOUBLE FROM wide
UNION ALL
SELECT 'clouds', date, c1::DOUBLE, c2::DOUBLE, c3::DOUBLE, c4::DOUBLE FROM wide
