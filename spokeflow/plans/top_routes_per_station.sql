-- Five most used end stations per start station.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
r AS (
    SELECT s, e, CAST(count(*) AS BIGINT) AS trips FROM (SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e FROM trips)
    WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2
)
SELECT s AS start_station_id, CAST(rank AS INTEGER) AS rank, e AS end_station_id, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY s ORDER BY trips DESC, e) AS rank FROM r
) WHERE rank <= 5
