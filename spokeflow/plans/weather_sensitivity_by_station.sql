-- Mean departures per station on dry days (no precipitation) and wet days (over 0.1 inch).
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
trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
daily AS (SELECT day, CAST(count(*) AS BIGINT) AS trips FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day FROM trips) WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily),
days AS (SELECT w.weather_date AS day, CASE WHEN w.prcp = 0 THEN 'dry' WHEN w.prcp > 0.1 THEN 'wet' END AS kind
         FROM keyed_weather w JOIN cal ON w.weather_date = cal.day WHERE w.prcp IS NOT NULL),
k AS (SELECT * FROM days WHERE kind IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE kind = 'dry') AS dry_days, count(*) FILTER (WHERE kind = 'wet') AS wet_days FROM k),
dep AS (SELECT sid, k.kind FROM (SELECT CASE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d')::DATE WHEN regexp_full_match(split_part(start_time, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')::DATE END AS day, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS sid FROM trips) t JOIN k ON t.day = k.day WHERE sid IS NOT NULL),
s AS (SELECT sid, count(*) FILTER (WHERE kind = 'dry') AS d, count(*) FILTER (WHERE kind = 'wet') AS w FROM dep GROUP BY sid)
SELECT sid AS station_id, CAST(n.dry_days AS BIGINT) AS dry_days, CAST(n.wet_days AS BIGINT) AS wet_days,
       CASE WHEN n.dry_days > 0 THEN d / n.dry_days END AS avg_dry_departures,
       CASE WHEN n.wet_days > 0 THEN w / n.wet_days END AS avg_wet_departures,
       CASE WHEN n.dry_days > 0 AND n.wet_days > 0 AND d > 0 THEN (w / n.wet_days) / (d / n.dry_days) END AS wet_dry_ratio
FROM s, n
