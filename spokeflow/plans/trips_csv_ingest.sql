-- Every trip line typed by position, repeats kept.
SELECT src_file, src_line, loaded_at,
       CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS trip_duration,
       CASE WHEN start_time <> '\N' THEN start_time END AS start_time,
       CASE WHEN stop_time <> '\N' THEN stop_time END AS stop_time,
       CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS start_station_id,
       CASE WHEN start_station_name <> '\N' THEN start_station_name END AS start_station_name,
       TRY_CAST(start_station_latitude AS DOUBLE) AS start_station_latitude,
       TRY_CAST(start_station_longitude AS DOUBLE) AS start_station_longitude,
       CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS end_station_id,
       CASE WHEN end_station_name <> '\N' THEN end_station_name END AS end_station_name,
       TRY_CAST(end_station_latitude AS DOUBLE) AS end_station_latitude,
       TRY_CAST(end_station_longitude AS DOUBLE) AS end_station_longitude,
       CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END AS bike_id,
       CASE WHEN user_type <> '\N' THEN user_type END AS user_type,
       CASE WHEN birth_year <> '\N' THEN birth_year END AS birth_year,
       CASE WHEN regexp_full_match(trim(gender), '[+-]?[0-9]+') THEN TRY_CAST(trim(gender) AS INTEGER) END AS gender,
       CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS start_date,
       (trip_duration IS NOT NULL AND trim(trip_duration) <> '' AND start_time IS NOT NULL AND trim(start_time) <> '' AND stop_time IS NOT NULL AND trim(stop_time) <> '' AND start_station_id IS NOT NULL AND trim(start_station_id) <> '' AND start_station_name IS NOT NULL AND trim(start_station_name) <> '' AND start_station_latitude IS NOT NULL AND trim(start_station_latitude) <> '' AND start_station_longitude IS NOT NULL AND trim(start_station_longitude) <> '' AND end_station_id IS NOT NULL AND trim(end_station_id) <> '' AND end_station_name IS NOT NULL AND trim(end_station_name) <> '' AND end_station_latitude IS NOT NULL AND trim(end_station_latitude) <> '' AND end_station_longitude IS NOT NULL AND trim(end_station_longitude) <> '' AND bike_id IS NOT NULL AND trim(bike_id) <> '' AND user_type IS NOT NULL AND trim(user_type) <> '' AND birth_year IS NOT NULL AND trim(birth_year) <> '' AND gender IS NOT NULL AND trim(gender) <> '') AS is_complete
FROM ride_lines
