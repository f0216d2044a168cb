-- The ten busiest start stations and their share of all trips.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
c AS (SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY 1 HAVING station_id IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, station_id, trips, share FROM (
    SELECT row_number() OVER (ORDER BY trips DESC, station_id) AS rank, station_id, trips, trips / sum(trips) OVER () AS share FROM c
) WHERE rank <= 10
