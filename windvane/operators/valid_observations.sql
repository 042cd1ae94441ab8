-- Valid observations of the landed responses, in DuckDB SQL.
-- One row per resp_id; status 200; body one complete JSON object; no declared
-- field of the wrong kind; objects main and wind and a value for clouds.all.
-- Used as a reference for the Spark jobs: prefix it to a query with WITH.
distinct_responses AS (
    SELECT DISTINCT ON (resp_id) * FROM responses
),
parsed AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS p
    FROM distinct_responses
),
kinds AS (
    SELECT *,
        coalesce(json_type(p, '$.main.temp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.feels_like') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.temp_min') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.temp_max') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.pressure') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.humidity') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.sea_level') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.main.grnd_level') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.wind.speed') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.wind.deg') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.wind.gust') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.clouds.all') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(p, '$.rain.1h') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        OR coalesce(json_type(p, '$.snow.1h') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
        AS wrong_kind
    FROM parsed
),
labelled AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http_error'
            WHEN p IS NULL OR json_type(p) <> 'OBJECT' OR wrong_kind THEN 'malformed'
            WHEN coalesce(json_type(p, '$.main'), '') <> 'OBJECT'
                 OR coalesce(json_type(p, '$.wind'), '') <> 'OBJECT'
                 OR coalesce(json_type(p, '$.clouds.all'), 'NULL') = 'NULL' THEN 'missing_field'
        END AS reject_reason
    FROM kinds
),
valid_obs AS (
    SELECT resp_id, loc_id, city, run_ts AS obs_ts,
        (p ->> '$.main.temp')::DOUBLE AS temp,
        (p ->> '$.main.feels_like')::DOUBLE AS feels_like,
        (p ->> '$.main.temp_min')::DOUBLE AS temp_min,
        (p ->> '$.main.temp_max')::DOUBLE AS temp_max,
        (p ->> '$.main.pressure')::BIGINT AS pressure,
        (p ->> '$.main.humidity')::BIGINT AS humidity,
        (p ->> '$.main.sea_level')::BIGINT AS sea_level,
        (p ->> '$.main.grnd_level')::BIGINT AS grnd_level,
        (p ->> '$.wind.speed')::DOUBLE AS speed,
        (p ->> '$.wind.deg')::BIGINT AS deg,
        (p ->> '$.wind.gust')::DOUBLE AS gust,
        (p ->> '$.clouds.all')::BIGINT AS clouds,
        (p ->> '$.rain.1h')::DOUBLE AS rain,
        (p ->> '$.snow.1h')::DOUBLE AS snow,
        run_ts::DATE AS obs_day,
        p, received_at
    FROM labelled
    WHERE reject_reason IS NULL
)
,
extra_keys AS (
    SELECT *,
        list_filter(coalesce(json_keys(p, '$.main'), []), lambda k: k NOT IN
            ('temp', 'feels_like', 'temp_min', 'temp_max', 'pressure', 'humidity', 'sea_level', 'grnd_level')
            AND json_type(p -> '$.main', '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS main_keys,
        list_filter(coalesce(json_keys(p, '$.wind'), []), lambda k: k NOT IN ('speed', 'deg', 'gust')
            AND json_type(p -> '$.wind', '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS wind_keys
    FROM valid_obs
),
valid_obs_extra AS (
    SELECT *,
        map_concat(
            map_from_entries(list_transform(list_filter(main_keys, lambda k: NOT list_contains(wind_keys, k)),
                lambda k: {'key': k, 'value': (p -> '$.main' ->> ('$."' || k || '"'))::DOUBLE})),
            map_from_entries(list_transform(wind_keys,
                lambda k: {'key': k, 'value': (p -> '$.wind' ->> ('$."' || k || '"'))::DOUBLE}))
        ) AS extra
    FROM extra_keys
)
