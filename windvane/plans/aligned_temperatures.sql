-- Temperature of four chosen locations on the common stamps of the day before the latest run.
SELECT v.obs_ts AS date,
       v.temp::DOUBLE AS c1,
       b.temp::DOUBLE AS c2,
       s.temp::DOUBLE AS c3,
       k.temp::DOUBLE AS c4
FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) v
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) b USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) s USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300 AND obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) k USING (obs_ts)
