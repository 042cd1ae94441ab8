-- Responses per run day and outcome.
SELECT run_ts::DATE AS obs_day, coalesce(reject_reason, 'valid') AS outcome, count(*) AS n_responses
FROM labelled GROUP BY ALL
