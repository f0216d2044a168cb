-- Trips per month and user type with the change against a year earlier.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
m AS (
    SELECT date_trunc('month', day)::DATE AS month, ut AS user_type, CAST(count(*) AS BIGINT) AS trips
    FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN trim(user_type) IS NULL OR trim(user_type) = '' THEN 'unknown' ELSE lower(trim(user_type)) END AS ut FROM trips) WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, a.user_type, a.trips, b.trips AS prior_year_trips, a.trips / b.trips - 1 AS yoy_change
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH AND a.user_type = b.user_type
