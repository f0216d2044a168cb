-- Every trip with a readable start time, typed fields and its day's keyed weather.
WITH keyed_weather AS (
    SELECT weather_date, prcp, snow, snwd, tmin, tmax
    FROM (
        SELECT try_strptime(weather_date, '%Y-%m-%d')::DATE AS weather_date,
               TRY_CAST(prcp AS DOUBLE) AS prcp,
               TRY_CAST(snow AS DOUBLE) AS snow,
               TRY_CAST(snwd AS DOUBLE) AS snwd,
               CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END AS tmin,
               CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END AS tmax,
               row_number() OVER (PARTITION BY try_strptime(weather_date, '%Y-%m-%d')::DATE
                                  ORDER BY CASE src_file WHEN 'weather_daily.csv' THEN 1
                                                         WHEN 'weather_revised.csv' THEN 2 ELSE 0 END DESC,
                                           src_line DESC) AS pick
        FROM weather_lines
        WHERE regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(weather_date, '%Y-%m-%d') IS NOT NULL
          AND weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> ''
    )
    WHERE pick = 1
),
trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT src_file, src_line, CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS start_ts, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS duration_s,
           CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS start_station_id, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS end_station_id, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike_id,
           trim(user_type) AS user_type, TRY_CAST(trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS birth_year, CASE WHEN regexp_full_match(trim(gender), '[+-]?[0-9]+') THEN TRY_CAST(trim(gender) AS INTEGER) END AS gender FROM trips
)
SELECT t.src_file, t.src_line, t.start_ts, CAST(t.start_ts AS DATE) AS start_day, t.duration_s, t.start_station_id, t.end_station_id, t.bike_id,
       t.user_type, t.birth_year, t.gender, w.prcp, w.snow, w.snwd, w.tmin, w.tmax
FROM t LEFT JOIN keyed_weather w ON CAST(t.start_ts AS DATE) = w.weather_date
WHERE t.start_ts IS NOT NULL
