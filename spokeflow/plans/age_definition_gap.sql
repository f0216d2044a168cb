-- Lines whose calendar and elapsed ages differ, per pair of ages.
WITH t AS (
    SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, TRY_CAST(trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS byr FROM ride_lines
),
a AS (
    SELECT CAST(year(day) - byr AS INTEGER) AS calendar_age, CAST(floor((day - make_date(byr, 1, 1)) / 365) AS INTEGER) AS elapsed_age
    FROM t WHERE day IS NOT NULL AND byr BETWEEN 1 AND 9999
)
SELECT calendar_age, elapsed_age, CAST(count(*) AS BIGINT) AS lines FROM a WHERE calendar_age <> elapsed_age GROUP BY 1, 2
