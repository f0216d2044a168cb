-- Lines per user type and birth-year class.
SELECT CASE WHEN trim(user_type) IS NULL OR trim(user_type) = '' THEN 'unknown' ELSE lower(trim(user_type)) END AS user_type, CASE
    WHEN birth_year IS NULL THEN 'absent'
    WHEN trim(birth_year) = '' THEN 'blank'
    WHEN birth_year = '\N' THEN 'marker'
    WHEN regexp_full_match(birth_year, '[+-]?[0-9]*\.0+') THEN 'decimal'
    WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') AND (CAST(birth_year AS DOUBLE) < 1900 OR CAST(birth_year AS DOUBLE) > 2010) THEN 'implausible'
    WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN 'year'
    ELSE 'other' END AS class, CAST(count(*) AS BIGINT) AS lines
FROM ride_lines GROUP BY 1, 2
