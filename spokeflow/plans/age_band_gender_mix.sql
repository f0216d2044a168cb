-- Trips by calendar-age band and gender code with each gender's share of the band.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT year(CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END) - TRY_CAST(trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS age, CASE WHEN regexp_full_match(trim(gender), '[+-]?[0-9]+') THEN TRY_CAST(trim(gender) AS INTEGER) END AS gender FROM trips
),
a AS (SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band_low, gender, CAST(count(*) AS BIGINT) AS trips FROM t WHERE age BETWEEN 16 AND 90 GROUP BY 1, 2)
SELECT band_low, gender, trips, trips / sum(trips) OVER (PARTITION BY band_low) AS share FROM a
