-- Lines per directed station pair, smallest names per pair, least used first.
WITH rides AS (
    SELECT CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(start_station_id AS INTEGER) END AS sid,
           CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(end_station_id AS INTEGER) END AS eid,
           CASE WHEN start_station_name <> '\N' THEN start_station_name END AS sname,
           CASE WHEN end_station_name <> '\N' THEN end_station_name END AS ename
    FROM ride_lines
    WHERE start_station_name IS NOT NULL AND start_station_name <> '\N'
)
SELECT sid AS start_station_id,
       min(sname COLLATE "binary") AS start_station_name,
       eid AS end_station_id,
       min(ename COLLATE "binary") AS end_station_name,
       CAST(count(*) AS BIGINT) AS station_frequency
FROM rides
WHERE sid IS NOT NULL AND eid IS NOT NULL
GROUP BY sid, eid
ORDER BY station_frequency, sid, eid
