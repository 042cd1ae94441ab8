-- One row per valid response and undeclared numeric key of main or wind.
SELECT resp_id, unnest(map_keys(extra)) AS key, unnest(map_values(extra)) AS value FROM valid_obs_extra
