-- The temperature mart of the day before the latest run under the old labels.
SELECT v.obs_ts AS date, k.temp::DOUBLE AS temp_valmora, b.temp::DOUBLE AS temp_brenik,
       v.temp::DOUBLE AS temp_saint_aurelle, s.temp::DOUBLE AS temp_kestrow
FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) v
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) b USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) s USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) k USING (obs_ts)
