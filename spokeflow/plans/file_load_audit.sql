-- Per delivered file: lines, distinct lines, complete lines and the days covered.
SELECT src_file, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_lines,
       CAST(sum(CASE WHEN trip_duration IS NOT NULL AND trim(trip_duration) <> '' AND start_time IS NOT NULL AND trim(start_time) <> '' AND stop_time IS NOT NULL AND trim(stop_time) <> '' AND start_station_id IS NOT NULL AND trim(start_station_id) <> '' AND start_station_name IS NOT NULL AND trim(start_station_name) <> '' AND start_station_latitude IS NOT NULL AND trim(start_station_latitude) <> '' AND start_station_longitude IS NOT NULL AND trim(start_station_longitude) <> '' AND end_station_id IS NOT NULL AND trim(end_station_id) <> '' AND end_station_name IS NOT NULL AND trim(end_station_name) <> '' AND end_station_latitude IS NOT NULL AND trim(end_station_latitude) <> '' AND end_station_longitude IS NOT NULL AND trim(end_station_longitude) <> '' AND bike_id IS NOT NULL AND trim(bike_id) <> '' AND user_type IS NOT NULL AND trim(user_type) <> '' AND birth_year IS NOT NULL AND trim(birth_year) <> '' AND gender IS NOT NULL AND trim(gender) <> '' THEN 1 ELSE 0 END) AS BIGINT) AS complete_lines,
       min(CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END) AS first_day, max(CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END) AS last_day
FROM ride_lines GROUP BY src_file
