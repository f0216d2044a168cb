-- Every trip line with the first check it fails (NULL when accepted).
SELECT src_file, src_line, CASE
    WHEN trip_duration IS NULL OR start_time IS NULL OR stop_time IS NULL OR start_station_id IS NULL OR start_station_name IS NULL OR start_station_latitude IS NULL OR start_station_longitude IS NULL OR end_station_id IS NULL OR end_station_name IS NULL OR end_station_latitude IS NULL OR end_station_longitude IS NULL OR bike_id IS NULL OR user_type IS NULL OR birth_year IS NULL OR gender IS NULL THEN 'short_line'
    WHEN trim(trip_duration) = '' OR trim(start_time) = '' OR trim(stop_time) = '' OR trim(start_station_id) = '' OR trim(start_station_name) = '' OR trim(start_station_latitude) = '' OR trim(start_station_longitude) = '' OR trim(end_station_id) = '' OR trim(end_station_name) = '' OR trim(end_station_latitude) = '' OR trim(end_station_longitude) = '' OR trim(bike_id) = '' OR trim(user_type) = '' OR trim(birth_year) = '' OR trim(gender) = '' THEN 'blank_field'
    WHEN (CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END) IS NULL THEN 'bad_start_time'
    WHEN NOT ((trip_duration = '\N' OR CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END IS NOT NULL) AND (start_station_id = '\N' OR CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END IS NOT NULL) AND (end_station_id = '\N' OR CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END IS NOT NULL) AND (bike_id = '\N' OR CASE WHEN regexp_full_match(trim(bike_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bike_id) AS INTEGER) END IS NOT NULL) AND (start_station_latitude = '\N' OR TRY_CAST(start_station_latitude AS DOUBLE) IS NOT NULL) AND (start_station_longitude = '\N' OR TRY_CAST(start_station_longitude AS DOUBLE) IS NOT NULL) AND (end_station_latitude = '\N' OR TRY_CAST(end_station_latitude AS DOUBLE) IS NOT NULL) AND (end_station_longitude = '\N' OR TRY_CAST(end_station_longitude AS DOUBLE) IS NOT NULL)) THEN 'bad_number'
    END AS reason
FROM ride_lines
