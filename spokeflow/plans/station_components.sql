-- Stations linked by any trip, ignoring direction: smallest reachable id and component size.
WITH RECURSIVE trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
r AS (SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e FROM trips),
nodes AS (SELECT s AS id FROM r WHERE s IS NOT NULL UNION SELECT e FROM r WHERE e IS NOT NULL),
edges AS (SELECT s AS src, e AS dst, CAST(count(*) AS BIGINT) AS weight FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <> e GROUP BY 1, 2),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT id, id FROM nodes UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id AS station_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
