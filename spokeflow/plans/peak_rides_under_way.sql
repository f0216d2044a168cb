-- The most rides under way at one moment of each day, tried at midnight and at every start.
-- The start time read to whole seconds: year-month-day or month/day/year, then the clock.
WITH read_times AS (
    SELECT *, regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 ') AS norm FROM ride_lines
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(norm, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
                   THEN try_strptime(split_part(norm, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
    FROM read_times
),
r AS (SELECT ts AS s, ts + to_seconds(d) AS e FROM (SELECT DISTINCT trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender, ts, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d FROM timed)
      WHERE ts IS NOT NULL AND d BETWEEN 60 AND 86400),
moments AS (SELECT DISTINCT s AS moment FROM r UNION SELECT DISTINCT CAST(CAST(s AS DATE) AS TIMESTAMP) FROM r),
counted AS (SELECT moment, count(r.s) AS n FROM moments LEFT JOIN r ON r.s <= moment AND moment < r.e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, n AS peak_rides, moment AS peak_at
FROM (SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS pick FROM counted) WHERE pick = 1
