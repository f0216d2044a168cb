-- Station pairs with morning flow one way and evening flow back.
WITH trips AS (SELECT DISTINCT ON (src_file, src_line) * FROM ride_lines),
t AS (
    SELECT ts, s, e, hour(ts) AS h FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?') AND CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER) < 24 THEN CAST(try_strptime(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[1] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[2] || '-' || string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[3], '%Y-%m-%d')::DATE AS TIMESTAMP) + to_hours(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[4] AS INTEGER)) + to_minutes(CAST(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[5] AS INTEGER)) + to_microseconds(CAST(CAST(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[6], '0') || '.' || rpad(substr(coalesce(string_split_regex(regexp_replace(start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ', '\3-\1-\2 '), '[-: .]')[7], ''), 1, 6), 6, '0') AS DECIMAL(12,6)) * 1000000 AS BIGINT)) END AS ts, CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_station_id) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_station_id) AS INTEGER) END AS e FROM trips)
    WHERE ts IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND s <> e AND dayofweek(ts) BETWEEN 1 AND 5
),
c AS (
    SELECT least(s, e) AS station_a, greatest(s, e) AS station_b,
           CAST(sum(CASE WHEN h BETWEEN 6 AND 9 AND s < e THEN 1 ELSE 0 END) AS BIGINT) AS am_ab,
           CAST(sum(CASE WHEN h BETWEEN 16 AND 19 AND s > e THEN 1 ELSE 0 END) AS BIGINT) AS pm_ba,
           CAST(sum(CASE WHEN h BETWEEN 6 AND 9 AND s > e THEN 1 ELSE 0 END) AS BIGINT) AS am_ba,
           CAST(sum(CASE WHEN h BETWEEN 16 AND 19 AND s < e THEN 1 ELSE 0 END) AS BIGINT) AS pm_ab
    FROM t WHERE h BETWEEN 6 AND 9 OR h BETWEEN 16 AND 19 GROUP BY 1, 2
)
SELECT *, least(am_ab, pm_ba) + least(am_ba, pm_ab) AS commute_score FROM c
