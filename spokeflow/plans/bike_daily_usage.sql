-- Per bike and day: trips, riding seconds and distinct start stations.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
bd AS (SELECT *, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips)
SELECT bike AS bike_id, day, CAST(count(*) AS BIGINT) AS trips, CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END), 0) AS BIGINT) AS ride_seconds,
       CAST(count(DISTINCT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END) AS BIGINT) AS stations
FROM bd WHERE bike IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
