-- Per day of the run span: expected locations, those without a valid observation, and the verdict.
WITH days AS (
    SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE AS obs_day FROM responses
),
expected AS (
    SELECT l.loc_id, d.obs_day FROM locations l, days d
    WHERE l.active_from <= d.obs_day AND (l.active_to IS NULL OR l.active_to >= d.obs_day)
),
counts AS (
    SELECT d.obs_day,
           count(e.loc_id) AS n_expected,
           count(e.loc_id) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM valid_obs v WHERE v.loc_id = e.loc_id AND v.obs_day = e.obs_day)) AS n_missing
    FROM days d LEFT JOIN expected e USING (obs_day)
    GROUP BY d.obs_day
)
SELECT obs_day, n_expected, n_missing, n_missing = 0 AS ready FROM counts
