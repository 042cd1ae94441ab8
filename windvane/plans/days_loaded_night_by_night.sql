-- A day is loaded at the first midnight after it by which every core city had a valid response.
WITH core AS (
    SELECT obs_day, loc_id, min(received_at) AS first_seen FROM valid_obs
    WHERE loc_id IN (7000000, 7000100, 7000200, 7000300) GROUP BY ALL
),
loaded AS (
    SELECT obs_day, greatest(obs_day, max(first_seen)::DATE) + 1 AS loaded_on FROM core
    GROUP BY obs_day HAVING count(*) = 4
)
SELECT v.obs_day, any_value(l.loaded_on)::DATE AS loaded_on,
    count(*) FILTER (v.received_at < l.loaded_on) AS n_staged,
    count(*) FILTER (l.loaded_on IS NULL OR v.received_at >= l.loaded_on) AS n_left_out
FROM valid_obs v LEFT JOIN loaded l USING (obs_day) GROUP BY v.obs_day
