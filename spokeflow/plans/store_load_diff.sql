-- Keys that this load adds to the keyed store, replaces and leaves, per month.
WITH keyed_trips AS (
    SELECT strftime(start_date, '%Y-%m-%d') || '#' || bike_id AS row_key,
           CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS trip_duration,
           start_date,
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
           CASE WHEN regexp_full_match(trim(gender), '[+-]?[0-9]+') THEN TRY_CAST(trim(gender) AS INTEGER) END AS gender
    FROM (
        SELECT *, row_number() OVER (PARTITION BY start_date, bike_id
                                     ORDER BY loaded_at DESC, src_file DESC, src_line DESC) AS pick
        FROM (SELECT *, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS start_date FROM ride_lines)
        WHERE start_date IS NOT NULL
          AND trip_duration IS NOT NULL AND trim(trip_duration) <> '' AND start_time IS NOT NULL AND trim(start_time) <> '' AND stop_time IS NOT NULL AND trim(stop_time) <> '' AND start_station_id IS NOT NULL AND trim(start_station_id) <> '' AND start_station_name IS NOT NULL AND trim(start_station_name) <> '' AND start_station_latitude IS NOT NULL AND trim(start_station_latitude) <> '' AND start_station_longitude IS NOT NULL AND trim(start_station_longitude) <> '' AND end_station_id IS NOT NULL AND trim(end_station_id) <> '' AND end_station_name IS NOT NULL AND trim(end_station_name) <> '' AND end_station_latitude IS NOT NULL AND trim(end_station_latitude) <> '' AND end_station_longitude IS NOT NULL AND trim(end_station_longitude) <> '' AND bike_id IS NOT NULL AND trim(bike_id) <> '' AND user_type IS NOT NULL AND trim(user_type) <> '' AND birth_year IS NOT NULL AND trim(birth_year) <> '' AND gender IS NOT NULL AND trim(gender) <> ''
    )
    WHERE pick = 1
)
SELECT CAST(date_trunc('month', coalesce(s.start_date, l.start_date)) AS DATE) AS month,
       count(*) FILTER (WHERE l.row_key IS NULL) AS stored_only, count(*) FILTER (WHERE s.row_key IS NULL) AS loaded_only,
       count(*) FILTER (WHERE l.row_key = s.row_key) AS in_both,
       count(*) FILTER (WHERE l.row_key = s.row_key AND (l.trip_duration IS DISTINCT FROM s.trip_duration OR l.start_date IS DISTINCT FROM s.start_date OR l.stop_time IS DISTINCT FROM s.stop_time OR l.start_station_id IS DISTINCT FROM s.start_station_id OR l.start_station_name IS DISTINCT FROM s.start_station_name OR l.start_station_latitude IS DISTINCT FROM s.start_station_latitude OR l.start_station_longitude IS DISTINCT FROM s.start_station_longitude OR l.end_station_id IS DISTINCT FROM s.end_station_id OR l.end_station_name IS DISTINCT FROM s.end_station_name OR l.end_station_latitude IS DISTINCT FROM s.end_station_latitude OR l.end_station_longitude IS DISTINCT FROM s.end_station_longitude OR l.bike_id IS DISTINCT FROM s.bike_id OR l.user_type IS DISTINCT FROM s.user_type OR l.birth_year IS DISTINCT FROM s.birth_year OR l.gender IS DISTINCT FROM s.gender)) AS changed,
       count(*) FILTER (WHERE l.row_key = s.row_key AND (l.user_type IS DISTINCT FROM s.user_type OR l.birth_year IS DISTINCT FROM s.birth_year OR l.gender IS DISTINCT FROM s.gender)) AS rider_changed
FROM ride_store s FULL JOIN keyed_trips l ON s.row_key = l.row_key GROUP BY 1
