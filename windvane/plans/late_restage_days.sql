-- Days before the cutoff (midnight after the last run day) that received valid
-- responses after it: late count and all valid responses of the day.
WITH c AS (SELECT (max(run_ts)::DATE + 1)::TIMESTAMP AS cutoff FROM responses)
SELECT obs_day,
       count(*) FILTER (WHERE received_at > (SELECT cutoff FROM c)) AS n_late,
       count(*) AS n_rows
FROM valid_obs
WHERE obs_day < (SELECT cutoff FROM c)::DATE
GROUP BY obs_day
HAVING count(*) FILTER (WHERE received_at > (SELECT cutoff FROM c)) > 0
