-- Per run day with a valid response: whether every core city reported, and when the last of them first did.
SELECT obs_day,
       count(DISTINCT loc_id) FILTER (WHERE loc_id IN (7000000, 7000100, 7000200, 7000300)) = 4 AS ready,
       CASE WHEN count(DISTINCT loc_id) FILTER (WHERE loc_id IN (7000000, 7000100, 7000200, 7000300)) = 4
            THEN greatest(min(received_at) FILTER (WHERE loc_id = 7000000), min(received_at) FILTER (WHERE loc_id = 7000100),
                          min(received_at) FILTER (WHERE loc_id = 7000200), min(received_at) FILTER (WHERE loc_id = 7000300))
       END AS ready_at
FROM valid_obs GROUP BY obs_day
