-- Fewest trips from the hub to each reachable station, and the heaviest edge arriving from one hop nearer.
WITH RECURSIVE trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
r AS (SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e FROM trips),
nodes AS (SELECT s AS id FROM r WHERE s IS NOT NULL UNION SELECT e FROM r WHERE e IS NOT NULL),
edges AS (SELECT s AS src, e AS dst, CAST(count(*) AS BIGINT) AS weight FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <> e GROUP BY 1, 2),
hub AS (SELECT s FROM r WHERE s IS NOT NULL GROUP BY s ORDER BY count(*) DESC, s LIMIT 1),
walk(id, hops) AS (SELECT s, 0 FROM hub UNION SELECT edges.dst, walk.hops + 1 FROM walk JOIN edges ON edges.src = walk.id WHERE walk.hops < (SELECT count(*) FROM nodes)),
h AS (SELECT id, min(hops) AS hops FROM walk GROUP BY id)
SELECT h.id AS station_id, CAST(h.hops AS INTEGER) AS hops,
       CAST(coalesce((SELECT max(weight) FROM edges JOIN h u ON u.id = edges.src WHERE edges.dst = h.id AND u.hops = h.hops - 1), 0) AS BIGINT) AS via_trips
FROM h
