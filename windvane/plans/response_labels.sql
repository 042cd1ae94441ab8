-- Every response once with its reject reason (NULL when valid).
SELECT resp_id, loc_id, city, run_ts, status, reject_reason FROM labelled
