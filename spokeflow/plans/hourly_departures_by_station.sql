-- Average departures per hour of day per start station, weekdays and weekends apart.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT ts, sid, CASE WHEN dayofweek(ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS kind
    FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS ts, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips) WHERE ts IS NOT NULL
),
days AS (SELECT kind, count(DISTINCT CAST(ts AS DATE)) AS days FROM t GROUP BY 1)
SELECT sid AS station_id, t.kind AS day_kind, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS departures,
       CAST(any_value(days.days) AS BIGINT) AS days, count(*) / any_value(days.days) AS avg_per_day
FROM t JOIN days ON t.kind = days.kind WHERE sid IS NOT NULL GROUP BY 1, 2, 3
