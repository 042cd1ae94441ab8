-- Each distinct archive stamp text as a zone-less timestamp and its day.
SELECT date, ts AS obs_ts, ts::DATE AS obs_day
FROM (
    SELECT DISTINCT date,
        try_cast(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)([+-]\d{2}:?\d{2}|Z)?$', 1)
                 || ' ' ||
                 regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)([+-]\d{2}:?\d{2}|Z)?$', 2)
                 AS TIMESTAMP) AS ts
    FROM archive_obs
)
