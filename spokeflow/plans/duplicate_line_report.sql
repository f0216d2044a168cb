-- Trip contents carried by more than one line.
SELECT bike_id, start_time, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT src_file) AS BIGINT) AS files, min(src_file) AS first_file
FROM ride_lines GROUP BY trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender
HAVING count(*) > 1
