-- Routes carrying at least half a percent of trips with both station ids readable (exact counts).
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
r AS (SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e FROM trips),
c AS (SELECT s, e, CAST(count(*) AS BIGINT) AS n FROM r WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CAST(sum(n) AS BIGINT) AS total FROM c)
SELECT s AS start_station_id, e AS end_station_id, n AS est_trips, total AS total_trips FROM c, t WHERE n >= total * 0.005
