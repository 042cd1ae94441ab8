-- One day's hourly mart of a measure for the four core cities (DuckDB SQL).
-- Placeholders: {measure} is temp, speed or clouds; {prefix} the column
-- prefix; {day} the day as YYYY-MM-DD, or an expression giving it.
-- Prefix with the valid observations CTEs.
SELECT v.obs_ts AS date,
       v.{measure}::DOUBLE AS {prefix}_valmora,
       b.{measure}::DOUBLE AS {prefix}_brenik,
       s.{measure}::DOUBLE AS {prefix}_saint_aurelle,
       k.{measure}::DOUBLE AS {prefix}_kestrow
FROM (SELECT * FROM valid_obs WHERE loc_id = 7000000 AND obs_day = {day}) v
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000100 AND obs_day = {day}) b USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000200 AND obs_day = {day}) s USING (obs_ts)
JOIN (SELECT * FROM valid_obs WHERE loc_id = 7000300 AND obs_day = {day}) k USING (obs_ts)
