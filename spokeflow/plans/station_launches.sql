-- Stations first seen per month and the trips started at them that month.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
sm AS (
    SELECT date_trunc('month', day)::DATE AS month, sid AS station_id, CAST(count(*) AS BIGINT) AS trips
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips)
    WHERE day IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
ends AS (
    SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS station_id, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END FROM trips
),
launch AS (SELECT station_id, date_trunc('month', min(day))::DATE AS month FROM ends WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY 1)
SELECT l.month, CAST(count(*) AS BIGINT) AS stations, CAST(coalesce(sum(sm.trips), 0) AS BIGINT) AS first_month_trips
FROM launch l LEFT JOIN sm ON sm.station_id = l.station_id AND sm.month = l.month GROUP BY l.month
