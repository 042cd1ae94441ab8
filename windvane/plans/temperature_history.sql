-- Hourly temperature of the four core cities over every day.
SELECT v.obs_ts AS date, v.temp::DOUBLE AS temp_valmora, b.temp::DOUBLE AS temp_brenik,
       s.temp::DOUBLE AS temp_saint_aurelle, k.temp::DOUBLE AS temp_kestrow
FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000) v
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100) b USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200) s USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300) k USING (obs_ts)
