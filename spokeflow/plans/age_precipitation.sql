-- Rides and precipitation per calendar age, over trip lines joined to every
-- dated weather line of their start day.
WITH weather AS (
    SELECT CASE WHEN regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(weather_date, '%Y-%m-%d')::DATE END AS day,
           TRY_CAST(prcp AS DOUBLE) AS prcp
    FROM weather_lines
),
rides AS (
    SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day,
           TRY_CAST(trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS birth_year
    FROM ride_lines
    WHERE birth_year IS NOT NULL AND birth_year <> '\N' AND length(start_time) >= 17
)
SELECT CAST(year(r.day) - r.birth_year AS INTEGER) AS age,
       CAST(count(*) AS BIGINT) AS num_of_people,
       max(w.prcp) AS max_precipitation,
       avg(w.prcp) AS average_precipitation,
       min(w.prcp) AS minimum_precipitation
FROM rides r JOIN weather w ON r.day = w.day
GROUP BY 1
ORDER BY 1 NULLS FIRST
