-- A day's observations of the core cities, tagged with the per-city relation name.
SELECT regexp_replace(l.city, '\s+', '', 'g') || '_temp' AS relation,
       o.resp_id, o.loc_id, o.city, o.obs_ts, o.temp, o.feels_like, o.temp_min, o.temp_max, o.pressure,
       o.humidity, o.sea_level, o.grnd_level, o.speed, o.deg, o.gust, o.clouds, o.rain, o.snow, o.extra, o.obs_day
FROM valid_obs_extra o JOIN locations l USING (loc_id)
WHERE o.loc_id IN (7000000, 7000100, 7000200, 7000300)
  AND o.obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)
