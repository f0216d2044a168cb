-- Lines per start-station name and weekday label; only the label is returned.
WITH rides AS (
    SELECT CASE WHEN start_station_name <> '\N' THEN start_station_name END AS name,
           CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day
    FROM ride_lines
    WHERE length(start_time) >= 17
)
SELECT name || ',' || dayname(day) AS day_of_week, CAST(count(*) AS BIGINT) AS num_of_people
FROM rides
GROUP BY name, name || ',' || dayname(day)
