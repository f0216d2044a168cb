-- Runs of days without a trip end between a station's first and last, from a full calendar of each.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
dated AS (SELECT *, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips),
ends AS (SELECT day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS st FROM dated UNION ALL SELECT day, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END FROM dated),
n AS (SELECT st, day, count(*) AS n FROM ends WHERE day IS NOT NULL AND st IS NOT NULL GROUP BY st, day),
span AS (SELECT st, min(day) AS lo, max(day) AS hi, sum(n) AS total FROM n GROUP BY st),
empty AS (SELECT st, day FROM (SELECT st, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span) ANTI JOIN n USING (st, day)),
runs AS (SELECT st, min(day) AS first_day, max(day) AS last_day, count(*) AS days
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY st ORDER BY day) AS INTEGER) AS run FROM empty) GROUP BY st, run)
SELECT st AS station_id, first_day, last_day, CAST(days AS INTEGER) AS days, CAST(days * total AS DOUBLE) / (hi - lo + 1) AS expected
FROM runs JOIN span USING (st) WHERE CAST(days * total AS DOUBLE) / (hi - lo + 1) >= 10
