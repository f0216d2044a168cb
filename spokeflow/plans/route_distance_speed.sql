-- Per directed station pair: distance of its first trip and lower-median speed.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT src_file, src_line, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e,
           TRY_CAST(start_station_latitude AS DOUBLE) AS lat1, TRY_CAST(start_station_longitude AS DOUBLE) AS lon1,
           TRY_CAST(end_station_latitude AS DOUBLE) AS lat2, TRY_CAST(end_station_longitude AS DOUBLE) AS lon2, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d FROM trips
),
k AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) AS km
    FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND s <> e AND lat1 <> 0 AND lon1 <> 0 AND lat2 <> 0 AND lon2 <> 0 AND d BETWEEN 60 AND 86400
),
v AS (SELECT *, km / (d / 3600.0) AS kmh, row_number() OVER (PARTITION BY s, e ORDER BY km / (d / 3600.0)) AS r, count(*) OVER (PARTITION BY s, e) AS n FROM k)
SELECT s AS start_station_id, e AS end_station_id, CAST(count(*) AS BIGINT) AS trips, arg_min(km, (src_file, src_line)) AS distance_km,
       min(kmh) FILTER (WHERE r * 100 >= n * 50) AS median_kmh
FROM v GROUP BY 1, 2
