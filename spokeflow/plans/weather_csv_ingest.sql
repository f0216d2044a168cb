-- Every weather line typed by position, repeats kept.
SELECT src_file, src_line, CASE WHEN regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(weather_date, '%Y-%m-%d')::DATE END AS weather_date,
       TRY_CAST(prcp AS DOUBLE) AS prcp, TRY_CAST(snow AS DOUBLE) AS snow, TRY_CAST(snwd AS DOUBLE) AS snwd,
       CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END AS tmin, CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END AS tmax,
       (weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> '') AS is_complete
FROM weather_lines
