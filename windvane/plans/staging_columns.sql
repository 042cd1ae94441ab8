-- Columns of the staging table and its row count after one day is loaded.
SELECT column_name, position, data_type,
       (SELECT count(*) FROM valid_obs WHERE obs_day = (SELECT max(run_ts)::DATE - 1 FROM responses)) AS n_rows
FROM (VALUES
    ('resp_id', 1, 'bigint'), ('loc_id', 2, 'bigint'), ('city', 3, 'string'), ('obs_ts', 4, 'timestamp_ntz'),
    ('temp', 5, 'double'), ('feels_like', 6, 'double'), ('temp_min', 7, 'double'), ('temp_max', 8, 'double'),
    ('pressure', 9, 'bigint'), ('humidity', 10, 'bigint'), ('sea_level', 11, 'bigint'), ('grnd_level', 12, 'bigint'),
    ('speed', 13, 'double'), ('deg', 14, 'bigint'), ('gust', 15, 'double'), ('clouds', 16, 'bigint'),
    ('rain', 17, 'double'), ('snow', 18, 'double'), ('extra', 19, 'map<string,double>'), ('obs_day', 20, 'date')
) AS t(column_name, position, data_type)
