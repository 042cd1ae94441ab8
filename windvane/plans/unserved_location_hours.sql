-- Whole hours of the run span, per active location, without a valid response.
WITH span AS (
    SELECT date_trunc('hour', min(run_ts)) AS lo, date_trunc('hour', max(run_ts)) AS hi FROM responses
),
hours AS (SELECT unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 HOUR)) AS run_ts),
expected AS (
    SELECT l.loc_id, h.run_ts, l.city FROM locations l, hours h
    WHERE l.active_from <= h.run_ts::DATE AND (l.active_to IS NULL OR l.active_to >= h.run_ts::DATE)
),
attempts AS (
    SELECT loc_id, run_ts, count(*) AS n_attempts,
           max(CASE WHEN rn = 1 THEN 1 END) AS one,
           any_value(status) FILTER (WHERE rn = 1) AS last_status
    FROM (SELECT *, row_number() OVER (PARTITION BY loc_id, run_ts ORDER BY received_at DESC, resp_id DESC) AS rn
          FROM distinct_responses WHERE loc_id IS NOT NULL)
    GROUP BY loc_id, run_ts
)
SELECT e.loc_id, e.run_ts, e.city, coalesce(a.n_attempts, 0) AS n_attempts, a.last_status
FROM expected e
LEFT JOIN attempts a USING (loc_id, run_ts)
WHERE NOT EXISTS (SELECT 1 FROM valid_obs v WHERE v.loc_id = e.loc_id AND v.obs_ts = e.run_ts)
