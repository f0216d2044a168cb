-- Bikes idle for 30 days or more before the last day of data.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
bd AS (SELECT *, CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips),
k AS (SELECT bike, day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS station FROM bd WHERE bike IS NOT NULL AND day IS NOT NULL),
l AS (SELECT bike, max(day) AS last_day FROM k GROUP BY 1),
e AS (SELECT max(last_day) AS end_day FROM l)
SELECT l.bike AS bike_id, l.last_day, CAST(e.end_day - l.last_day AS INTEGER) AS days_idle,
       (SELECT min(station) FROM k WHERE k.bike = l.bike AND k.day = l.last_day) AS last_station
FROM l, e WHERE e.end_day - l.last_day >= 30
