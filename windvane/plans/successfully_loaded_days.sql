-- Days of the run log with at least one successful staging load.
SELECT DISTINCT obs_day FROM run_log WHERE job = 'staging' AND state = 'success'
