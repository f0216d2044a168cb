-- Trips starting where the bike's previous trip did not end.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT src_file, src_line, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e, CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS ts FROM trips
),
o AS (
    SELECT *, lag(e) OVER w AS prev_e, lag(ts) OVER w AS prev_ts FROM t
    WHERE bike IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY bike ORDER BY ts, src_file, src_line)
)
SELECT bike AS bike_id, prev_ts AS prev_start, ts AS this_start, prev_e AS from_station, s AS to_station FROM o WHERE prev_e <> s
