-- Trips whose duration, stamps or speed cannot be right, with the first failing rule.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT src_file, src_line, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d, CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS a, CASE WHEN regexp_full_match(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(stop_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS b,
           TRY_CAST(start_station_latitude AS DOUBLE) AS lat1, TRY_CAST(start_station_longitude AS DOUBLE) AS lon1, TRY_CAST(end_station_latitude AS DOUBLE) AS lat2, TRY_CAST(end_station_longitude AS DOUBLE) AS lon2
    FROM trips
),
r AS (
    SELECT src_file, src_line, CASE
        WHEN d IS NULL OR d < 60 OR d > 86400 THEN 'bad_duration'
        WHEN a IS NOT NULL AND b IS NOT NULL AND abs(epoch_us(b) - epoch_us(a) - CAST(d AS BIGINT) * 1000000) > 60000000 THEN 'stamp_mismatch'
        WHEN lat1 <> 0 AND lon1 <> 0 AND lat2 <> 0 AND lon2 <> 0
         AND 2 * 6371.0 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) / (d / 3600.0) > 45
        THEN 'too_fast' END AS reason
    FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
