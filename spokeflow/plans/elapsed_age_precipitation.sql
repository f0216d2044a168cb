-- Rides with known precipitation and its statistics per elapsed age (whole
-- 365-day periods since 1 January of the birth year).
WITH weather AS (
    SELECT CASE WHEN regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(weather_date, '%Y-%m-%d')::DATE END AS day,
           TRY_CAST(prcp AS DOUBLE) AS prcp
    FROM weather_lines
),
parsed AS (
    SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day,
           TRY_CAST(trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS birth_year
    FROM ride_lines
    WHERE length(start_time) >= 17
),
rides AS (SELECT * FROM parsed WHERE birth_year BETWEEN 1 AND 9999)
SELECT CAST(floor((r.day - make_date(r.birth_year, 1, 1)) / 365) AS INTEGER) AS age,
       CAST(count(w.prcp) AS BIGINT) AS num_rides,
       avg(w.prcp) AS avg_precipitation,
       max(w.prcp) AS max_precipitation,
       min(w.prcp) AS min_precipitation
FROM rides r JOIN weather w ON r.day = w.day
GROUP BY 1
