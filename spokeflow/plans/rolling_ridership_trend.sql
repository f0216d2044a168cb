-- Daily trips with trailing 7-day and 28-day means over the full calendar.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
daily AS (SELECT day, CAST(count(*) AS BIGINT) AS trips FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips) WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily),
z AS (SELECT cal.day, CAST(coalesce(d.trips, 0) AS BIGINT) AS trips FROM cal LEFT JOIN daily d ON cal.day = d.day)
SELECT day, trips,
       avg(trips) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7,
       avg(trips) OVER (ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_28
FROM z
