-- Each response id once with all columns and the number of rows carrying it.
SELECT resp_id, any_value(loc_id) AS loc_id, any_value(city) AS city, any_value(run_ts) AS run_ts,
       any_value(received_at) AS received_at, any_value(poll_kind) AS poll_kind, any_value(attempt) AS attempt,
       any_value(status) AS status, any_value(body) AS body, any_value(collector) AS collector,
       count(*) AS copies
FROM responses GROUP BY resp_id
