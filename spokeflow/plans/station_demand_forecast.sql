-- Weighted mean departures per station, weekday and hour over all days, for each hour of the next week.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (SELECT ts, CAST(ts AS DATE) AS day, sid FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS ts, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips) WHERE ts IS NOT NULL AND sid IS NOT NULL),
l AS (SELECT min(day) AS first_day, max(day) AS last_day FROM t),
ages AS (SELECT day, date_diff('day', day, last_day) AS age FROM (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day, last_day FROM l)),
days AS (SELECT day, dayofweek(day) AS dow, pow(0.5, abs(age - round(age / 365.25) * 365.25) / 28.0 + round(age / 365.25)) AS w FROM ages),
total AS (SELECT dow, sum(w) AS w FROM days GROUP BY 1),
prof AS (SELECT sid, d.dow, hour(ts) AS h, sum(d.w) / any_value(total.w) AS x FROM t JOIN days d USING (day) JOIN total ON total.dow = d.dow GROUP BY 1, 2, 3),
hrs AS (SELECT unnest(generate_series(CAST(last_day + 1 AS TIMESTAMP), CAST(last_day + 8 AS TIMESTAMP) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start FROM l),
grid AS (SELECT s.sid, hrs.hour_start FROM (SELECT DISTINCT sid FROM t) s, hrs)
SELECT g.sid AS station_id, g.hour_start, coalesce(p.x, 0.0) AS expected_departures
FROM grid g LEFT JOIN prof p ON p.sid = g.sid AND p.dow = dayofweek(g.hour_start) AND p.h = hour(g.hour_start)
