-- Exact duration percentiles per user type and month (smallest value reaching each fraction).
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT CASE WHEN trim(user_type) IS NULL OR trim(user_type) = '' THEN 'unknown' ELSE lower(trim(user_type)) END AS user_type, date_trunc('month', CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END)::DATE AS month, CASE WHEN regexp_full_match(trim(trip_duration), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_duration) AS INTEGER) END AS d FROM trips
),
k AS (SELECT *, row_number() OVER (PARTITION BY user_type, month ORDER BY d) AS r, count(*) OVER (PARTITION BY user_type, month) AS n
      FROM t WHERE month IS NOT NULL AND d BETWEEN 60 AND 86400)
SELECT user_type, month, CAST(count(*) AS BIGINT) AS trips, min(d) FILTER (WHERE r * 100 >= n * 50) AS p50,
       min(d) FILTER (WHERE r * 100 >= n * 90) AS p90, min(d) FILTER (WHERE r * 100 >= n * 99) AS p99
FROM k GROUP BY 1, 2
