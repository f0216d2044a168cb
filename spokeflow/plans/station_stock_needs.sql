-- Bikes and docks that each station needed on each day, from its stock after every second with a change.
-- The start time read to whole seconds: year-month-day or month/day/year, then the clock.
WITH read_times AS (
    SELECT *, regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 ') AS norm FROM ride_lines
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(norm, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
                   THEN try_strptime(split_part(norm, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
    FROM read_times
),
r AS (SELECT * FROM (SELECT DISTINCT trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender, ts, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS a, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS b FROM timed)
      WHERE ts IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND d BETWEEN 60 AND 86400),
c AS (SELECT a AS station_id, ts AS moment, -1 AS n FROM r UNION ALL SELECT b, ts + to_seconds(d), 1 FROM r),
s AS (SELECT station_id, CAST(moment AS DATE) AS day, moment, sum(n) AS n FROM c GROUP BY station_id, moment),
l AS (SELECT *, sum(n) OVER (PARTITION BY station_id, day ORDER BY moment) AS level FROM s)
SELECT station_id, day, CAST(greatest(-min(level), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(-min(level), 0) + greatest(max(level), 0) AS BIGINT) AS docks_needed
FROM l GROUP BY station_id, day
