-- Days far from the other days of their month and weekday (leave-one-out z-score).
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
daily AS (SELECT day, CAST(count(*) AS BIGINT) AS trips FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips) WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily),
z AS (SELECT cal.day, CAST(coalesce(d.trips, 0) AS BIGINT) AS trips FROM cal LEFT JOIN daily d ON cal.day = d.day),
g AS (
    SELECT a.day, a.trips, avg(b.trips) AS mean, stddev_samp(b.trips) AS stddev, count(b.trips) AS n
    FROM z a JOIN z b ON date_trunc('month', a.day) = date_trunc('month', b.day)
     AND dayofweek(a.day) = dayofweek(b.day) AND a.day <> b.day
    GROUP BY a.day, a.trips
)
SELECT day, trips, mean, stddev, (trips - mean) / stddev AS z
FROM g WHERE n >= 3 AND stddev > 0 AND abs(trips - mean) / stddev > 3
