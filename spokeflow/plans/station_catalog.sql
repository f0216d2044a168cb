-- Station dimension from trip ends: current name, usual position, first and last day.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
ends AS (
    SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS station_id, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, src_file, src_line, CASE WHEN trim(start_station_name) <> '' AND trim(start_station_name) <> '\N' THEN trim(start_station_name) END AS name,
           TRY_CAST(start_station_latitude AS DOUBLE) AS lat, TRY_CAST(start_station_longitude AS DOUBLE) AS lon FROM trips
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END, src_file, src_line, CASE WHEN trim(end_station_name) <> '' AND trim(end_station_name) <> '\N' THEN trim(end_station_name) END,
           TRY_CAST(end_station_latitude AS DOUBLE), TRY_CAST(end_station_longitude AS DOUBLE) FROM trips
),
e AS (SELECT * FROM ends WHERE station_id IS NOT NULL AND day IS NOT NULL),
base AS (SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS ends FROM e GROUP BY 1),
nm AS (SELECT station_id, arg_max(name, (day, src_file, src_line, name)) AS current_name FROM e WHERE name IS NOT NULL GROUP BY 1),
pos AS (
    SELECT station_id, lat, lon, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, lon) AS pick
    FROM e WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY 1, 2, 3
)
SELECT b.station_id, nm.current_name, p.lat AS latitude, p.lon AS longitude, b.first_day, b.last_day, b.ends
FROM base b LEFT JOIN nm ON nm.station_id = b.station_id LEFT JOIN pos p ON p.station_id = b.station_id AND p.pick = 1
