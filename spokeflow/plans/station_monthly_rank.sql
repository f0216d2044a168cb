-- Rank of each start station within each month and its change from the month before.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
sm AS (
    SELECT date_trunc('month', day)::DATE AS month, sid AS station_id, CAST(count(*) AS BIGINT) AS trips
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips)
    WHERE day IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS rank FROM sm)
SELECT a.month, a.station_id, a.trips, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON b.station_id = a.station_id AND b.month = a.month - INTERVAL 1 MONTH
