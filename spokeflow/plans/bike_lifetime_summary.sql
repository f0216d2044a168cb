-- Per bike: first and last day, trips, days ridden and riding hours.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
bd AS (SELECT *, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips),
k AS (SELECT *, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d FROM bd WHERE bike IS NOT NULL AND day IS NOT NULL)
SELECT bike AS bike_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT day) AS BIGINT) AS days_ridden,
       coalesce(sum(CASE WHEN d BETWEEN 60 AND 86400 THEN d END), 0) / 3600.0 AS ride_hours
FROM k GROUP BY 1
