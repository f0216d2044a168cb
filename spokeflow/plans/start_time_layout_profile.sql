-- Lines per file and start-time layout, with those under 17 characters.
WITH t AS (
    SELECT src_file, CASE
        WHEN start_time IS NULL OR trim(start_time) = '' THEN 'missing'
        WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN 'iso'
        WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\.[0-9]+') THEN 'iso_fraction'
        WHEN regexp_full_match(start_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN 'us_seconds'
        WHEN regexp_full_match(start_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN 'us_minutes'
        ELSE 'other' END AS layout, coalesce(length(start_time), 0) AS n
    FROM ride_lines
)
SELECT src_file, layout, CAST(count(*) AS BIGINT) AS lines, CAST(sum(CASE WHEN n < 17 THEN 1 ELSE 0 END) AS BIGINT) AS short_lines FROM t GROUP BY 1, 2
