-- Trip days without a complete, dated weather line.
WITH usable AS (
    SELECT DISTINCT try_strptime(weather_date, '%Y-%m-%d')::DATE AS day FROM weather_lines
    WHERE regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> ''
),
days AS (
    SELECT start_day, CAST(count(*) AS BIGINT) AS trip_lines
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS start_day FROM ride_lines)
    WHERE start_day IS NOT NULL GROUP BY 1
),
raw AS (SELECT weather_date AS day_text, count(*) AS n FROM weather_lines GROUP BY 1)
SELECT d.start_day, d.trip_lines, CAST(coalesce(r.n, 0) AS BIGINT) AS raw_weather_lines
FROM days d LEFT JOIN raw r ON strftime(d.start_day, '%Y-%m-%d') = r.day_text
WHERE d.start_day NOT IN (SELECT day FROM usable WHERE day IS NOT NULL)
