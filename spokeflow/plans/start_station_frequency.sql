-- Lines per exact start-station name, least used first.
SELECT start_station_name, CAST(count(*) AS BIGINT) AS station_frequency
FROM ride_lines
WHERE start_station_name IS NOT NULL AND start_station_name <> '\N'
GROUP BY start_station_name
ORDER BY station_frequency, start_station_name
