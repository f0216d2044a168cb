-- Rides per age on wet days, and those expected from each wet day's matching dry days.
WITH keyed_weather AS (
    SELECT weather_date, prcp, snow, snwd, tmin, tmax
    FROM (
        SELECT try_strptime(weather_date, '%Y-%m-%d')::DATE AS weather_date,
               TRY_CAST(prcp AS DOUBLE) AS prcp,
               TRY_CAST(snow AS DOUBLE) AS snow,
               TRY_CAST(snwd AS DOUBLE) AS snwd,
               CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END AS tmin,
               CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END AS tmax,
               row_number() OVER (PARTITION BY try_strptime(weather_date, '%Y-%m-%d')::DATE
                                  ORDER BY CASE src_file WHEN 'weather_daily.csv' THEN 1
                                                         WHEN 'weather_revised.csv' THEN 2 ELSE 0 END DESC,
                                           src_line DESC) AS pick
        FROM weather_lines
        WHERE regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(weather_date, '%Y-%m-%d') IS NOT NULL
          AND weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> ''
    )
    WHERE pick = 1
),
r AS (SELECT day, CAST(year(day) - trunc(TRY_CAST(birth_year AS DOUBLE)) AS INTEGER) AS age
      FROM (SELECT *, CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM (SELECT DISTINCT trip_duration, start_time, stop_time, start_station_id, start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, user_type, birth_year, gender FROM ride_lines)) WHERE day IS NOT NULL AND abs(TRY_CAST(birth_year AS DOUBLE)) < 2e9),
days AS (SELECT weather_date AS day, prcp > 0.1 AS wet, date_trunc('month', weather_date) AS m, dayofweek(weather_date) AS w FROM keyed_weather WHERE prcp = 0 OR prcp > 0.1),
pairs AS (SELECT a.day, b.day AS match FROM days a JOIN days b ON a.wet AND NOT b.wet AND a.m = b.m AND a.w = b.w),
dry AS (SELECT p.day, r.age, count(*) AS n, sum(count(*)) OVER (PARTITION BY p.day) AS total FROM pairs p JOIN r ON r.day = p.match GROUP BY p.day, r.age),
wet AS (SELECT day, age, count(*) AS n FROM r WHERE day IN (SELECT day FROM dry) GROUP BY day, age),
e AS (SELECT age, 0 AS n, dry.n / total * coalesce((SELECT sum(wet.n) FROM wet WHERE wet.day = dry.day), 0) AS expected FROM dry UNION ALL SELECT age, n, 0 FROM wet)
SELECT age, CAST(sum(n) AS BIGINT) AS wet_rides, sum(expected) AS expected_rides, CASE WHEN sum(expected) <> 0 THEN sum(n) / sum(expected) END AS ratio FROM e GROUP BY age
