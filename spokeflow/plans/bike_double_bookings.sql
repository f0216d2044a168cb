-- Rides that overlap others of their bike, by comparing all pairs of a bike's rides.
-- The start time read to whole seconds: year-month-day or month/day/year, then the clock.
WITH read_times AS (
    SELECT *, regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 ') AS norm FROM ride_lines
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(norm, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
                   THEN try_strptime(split_part(norm, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
    FROM read_times
),
r AS (SELECT row_number() OVER () AS id, b, ts AS s, d, ts + to_seconds(d) AS e
      FROM (SELECT DISTINCT trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender, ts, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS b FROM timed)
      WHERE ts IS NOT NULL AND b IS NOT NULL AND d > 0)
SELECT x.b AS bike_id, x.s AS start_ts, x.d AS duration_s, count(*) AS overlaps
FROM r x JOIN r y ON x.b = y.b AND x.id <> y.id AND x.s < y.e AND y.s < x.e GROUP BY x.id, x.b, x.s, x.d
