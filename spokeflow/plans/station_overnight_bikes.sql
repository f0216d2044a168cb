-- Bikes at each station at the end of each day, from the latest ride of every bike up to every day.
-- The start time read to whole seconds: year-month-day or month/day/year, then the clock.
WITH read_times AS (
    SELECT *, regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 ') AS norm FROM ride_lines
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(norm, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
                   THEN try_strptime(split_part(norm, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
    FROM read_times
),
k AS (SELECT CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS b, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS st, ts, rpad(regexp_extract(norm, '\.([0-9]+)$', 1), 6, '0') AS fraction, src_file, src_line, CAST(ts AS DATE) AS d FROM timed),
kept AS (SELECT * FROM k WHERE ts IS NOT NULL AND b IS NOT NULL AND st IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY b, d ORDER BY ts DESC, fraction DESC, src_file DESC, src_line DESC) AS pick FROM kept) WHERE pick = 1),
days AS (SELECT DISTINCT d AS day FROM kept),
at_end AS (SELECT day, b, max(d) AS d FROM days JOIN last ON d <= day GROUP BY day, b)
SELECT st AS station_id, day, count(*) AS bikes, count(*) FILTER (WHERE day - d >= 30) AS idle_bikes
FROM at_end JOIN last USING (b, d) GROUP BY st, day
