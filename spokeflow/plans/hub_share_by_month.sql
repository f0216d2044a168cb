-- Share of each month's trips starting at the busiest station overall.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
sm AS (
    SELECT date_trunc('month', day)::DATE AS month, sid AS station_id, CAST(count(*) AS BIGINT) AS trips
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips)
    WHERE day IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
),
hub AS (SELECT station_id FROM sm GROUP BY 1 ORDER BY sum(trips) DESC, station_id LIMIT 1)
SELECT month, (SELECT station_id FROM hub) AS hub_id, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN station_id = (SELECT station_id FROM hub) THEN trips ELSE 0 END) AS BIGINT) AS hub_trips,
       sum(CASE WHEN station_id = (SELECT station_id FROM hub) THEN trips ELSE 0 END) / sum(trips) AS share
FROM sm GROUP BY month
