-- One day's hourly rain and snow for the four core cities (DuckDB SQL).
-- Placeholder: {day} the day as YYYY-MM-DD, or an expression giving it.
-- Prefix with the valid observations CTEs.
SELECT v.obs_ts AS date,
       v.rain AS rain_valmora, b.rain AS rain_brenik,
       s.rain AS rain_saint_aurelle, k.rain AS rain_kestrow,
       v.snow AS snow_valmora, b.snow AS snow_brenik,
       s.snow AS snow_saint_aurelle, k.snow AS snow_kestrow
FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000 AND obs_day = {day}) v
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100 AND obs_day = {day}) b USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200 AND obs_day = {day}) s USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300 AND obs_day = {day}) k USING (obs_ts)
