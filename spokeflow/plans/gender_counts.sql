-- Lines per gender code that reads as an integer.
SELECT CAST(gender AS INTEGER) AS gender, CAST(count(*) AS BIGINT) AS num_of_people
FROM ride_lines
WHERE regexp_full_match(trim(gender), '[+-]?[0-9]+')
GROUP BY 1
