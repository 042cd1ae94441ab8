-- Archive key-stamps stored more than once, with their number of distinct versions.
SELECT object_key, date, count(*) AS n_rows,
       count(DISTINCT (temp, feels_like, temp_min, temp_max, pressure, humidity, sea_level, grnd_level,
                       speed, deg, gust, clouds, rain, snow)) AS n_versions
FROM archive_obs GROUP BY object_key, date HAVING count(*) >= 2
