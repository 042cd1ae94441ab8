-- Per job and day: state of the latest try, number of entries, any success.
SELECT job, obs_day,
       any_value(state) FILTER (WHERE rn = 1) AS latest_state,
       count(*) AS n_entries,
       bool_or(state = 'success') AS ever_success
FROM (SELECT *, row_number() OVER (PARTITION BY job, obs_day ORDER BY started_at DESC, log_id DESC) AS rn FROM run_log)
GROUP BY job, obs_day
