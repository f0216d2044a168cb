-- Every weather line with the first check it fails (NULL when accepted).
SELECT src_file, src_line, CASE
    WHEN NOT (weather_date IS NOT NULL AND trim(weather_date) <> '' AND prcp IS NOT NULL AND trim(prcp) <> '' AND snow IS NOT NULL AND trim(snow) <> '' AND snwd IS NOT NULL AND trim(snwd) <> '' AND tmin IS NOT NULL AND trim(tmin) <> '' AND tmax IS NOT NULL AND trim(tmax) <> '') THEN 'blank_field'
    WHEN NOT regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(weather_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN NOT ((prcp = 'T' OR TRY_CAST(prcp AS DOUBLE) IS NOT NULL) AND (snow = 'T' OR TRY_CAST(snow AS DOUBLE) IS NOT NULL)
              AND (snwd = 'T' OR TRY_CAST(snwd AS DOUBLE) IS NOT NULL) AND CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END IS NOT NULL) THEN 'bad_number'
    WHEN CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmin) AS INTEGER) END > CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+') THEN TRY_CAST(trim(tmax) AS INTEGER) END THEN 'min_above_max'
    END AS reason
FROM weather_lines
