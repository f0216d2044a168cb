-- Keyed trips (distinct active bikes) per day with that day's keyed weather.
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
),
keyed_weather AS (
    SELECT weather_date, prcp, snow, snwd, tmin, tmax
    FROM (
        SELECT try_strptime(weather_date, '%Y-%m-%d')::DATE AS weather_date,
               TRY_CAST(prcp AS DOUBLE) AS prcp,
               TRY_CAST(snow AS DOUBLE) AS snow,
               TRY_CAST(snwd AS DOUBLE) AS snwd,
               CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END AS tmin,
               CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END AS tmax,
               row_number() OVER (PARTITION BY try_strptime(weather_date, '%Y-%m-%d')::DATE
                                  ORDER BY CASE src_file WHEN 'weather_daily.csv' THEN 1
                                                         WHEN 'weather_revised.csv' THEN 2 ELSE 0 END DESC,
                                           src_line DESC) AS pick
        FROM weather_lines
        WHERE regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(weather_date, '%Y-%m-%d') IS NOT NULL
          AND weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> ''
    )
    WHERE pick = 1
)
SELECT d.start_date, d.active_bikes, w.prcp, w.tmax, w.tmin
FROM (SELECT start_date, CAST(count(*) AS BIGINT) AS active_bikes FROM keyed_trips GROUP BY 1) d
JOIN keyed_weather w ON d.start_date = w.weather_date
ORDER BY d.start_date
