-- Average daily trips per precipitation band over weather days in the trip span.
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
days AS (
    SELECT w.prcp, coalesce(d.trips, 0) AS trips
    FROM keyed_weather w JOIN cal ON w.weather_date = cal.day
    LEFT JOIN daily d ON d.day = w.weather_date
    WHERE w.prcp IS NOT NULL
),
banded AS (
    SELECT CASE WHEN prcp = 0 THEN 'dry' WHEN prcp > 0 AND prcp <= 0.1 THEN 'light'
                WHEN prcp > 0.1 AND prcp <= 0.5 THEN 'moderate' WHEN prcp > 0.5 THEN 'heavy' END AS band, trips FROM days
)
SELECT band, CAST(count(*) AS BIGINT) AS days, CAST(sum(trips) AS BIGINT) AS trips, sum(trips) / count(*) AS avg_daily_trips
FROM banded WHERE band IS NOT NULL GROUP BY band
