-- Departures on each wet day beside the mean of its matching dry days, averaged per station.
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
t AS (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE
                WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS st FROM (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines)),
n AS (SELECT st, day, count(*) AS n FROM t WHERE day IS NOT NULL AND st IS NOT NULL GROUP BY st, day),
days AS (SELECT weather_date AS day, prcp > 0.1 AS wet, date_trunc('month', weather_date) AS m, dayofweek(weather_date) AS w FROM keyed_weather
         WHERE (prcp = 0 OR prcp > 0.1) AND weather_date BETWEEN (SELECT min(day) FROM t) AND (SELECT max(day) FROM t)),
pairs AS (SELECT a.day, b.day AS match FROM days a JOIN days b ON a.wet AND NOT b.wet AND a.m = b.m AND a.w = b.w),
st AS (SELECT DISTINCT st FROM n),
dry AS (SELECT st.st, p.day, avg(coalesce(n.n, 0)) AS dry FROM st CROSS JOIN pairs p LEFT JOIN n ON n.st = st.st AND n.day = p.match GROUP BY st.st, p.day),
both_means AS (SELECT d.st, count(*) AS wet_days, avg(coalesce(n.n, 0)) AS wet_avg, avg(dry) AS dry_avg FROM dry d LEFT JOIN n ON n.st = d.st AND n.day = d.day GROUP BY d.st)
SELECT st.st AS station_id, coalesce(wet_days, 0) AS wet_days, wet_avg, dry_avg, CASE WHEN dry_avg <> 0 THEN wet_avg / dry_avg END AS ratio
FROM st LEFT JOIN both_means USING (st)
