-- Responses that cannot become observations, verbatim with their reason.
SELECT resp_id, loc_id, city, run_ts, received_at, status, body, reject_reason
FROM labelled WHERE reject_reason IS NOT NULL
