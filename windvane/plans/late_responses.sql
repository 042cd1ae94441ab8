-- Valid responses received on a later calendar day than their run time.
SELECT resp_id, loc_id, obs_day, received_at,
       date_diff('microsecond', obs_ts, received_at) / 1e6 AS delay_s
FROM valid_obs WHERE received_at::DATE > obs_ts::DATE
