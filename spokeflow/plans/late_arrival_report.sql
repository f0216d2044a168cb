-- Lines landing more than 35 days after their start day, per file and start month.
WITH t AS (SELECT src_file, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CAST(timezone('UTC', loaded_at) AS DATE) AS landed FROM ride_lines)
SELECT src_file, date_trunc('month', day)::DATE AS start_month, CAST(count(*) AS BIGINT) AS late_lines, CAST(max(landed - day) AS INTEGER) AS max_days_late
FROM t WHERE day IS NOT NULL AND landed - day > 35 GROUP BY 1, 2
