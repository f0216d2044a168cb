-- Stations reported at several positions or at the 0,0 placeholder.
WITH ends AS (
    SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS station_id, TRY_CAST(start_station_latitude AS DOUBLE) AS lat, TRY_CAST(start_station_longitude AS DOUBLE) AS lon FROM ride_lines
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END, TRY_CAST(end_station_latitude AS DOUBLE), TRY_CAST(end_station_longitude AS DOUBLE) FROM ride_lines
),
p AS (SELECT station_id, lat, lon, count(*) AS n FROM ends WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3),
a AS (
    SELECT station_id, CAST(count(*) AS BIGINT) AS positions,
           CAST(coalesce(sum(CASE WHEN lat = 0 AND lon = 0 THEN n END), 0) AS BIGINT) AS zero_lines,
           max(lat) FILTER (WHERE NOT (lat = 0 AND lon = 0)) - min(lat) FILTER (WHERE NOT (lat = 0 AND lon = 0)) AS lat_spread,
           max(lon) FILTER (WHERE NOT (lat = 0 AND lon = 0)) - min(lon) FILTER (WHERE NOT (lat = 0 AND lon = 0)) AS lon_spread
    FROM p GROUP BY 1
)
SELECT * FROM a WHERE positions > 1 OR zero_lines > 0
