-- Days whose dated weather lines repeat, and the rows a plain join makes for them.
WITH w AS (
    SELECT try_strptime(weather_date, '%Y-%m-%d')::DATE AS day, CAST(count(*) AS BIGINT) AS weather_lines
    FROM weather_lines WHERE regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(weather_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1
),
t AS (
    SELECT start_day, CAST(count(*) AS BIGINT) AS trip_lines
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS start_day FROM ride_lines)
    WHERE start_day IS NOT NULL GROUP BY 1
)
SELECT t.start_day, w.weather_lines, t.trip_lines, t.trip_lines * w.weather_lines AS joined_rows
FROM t JOIN w ON t.start_day = w.day
