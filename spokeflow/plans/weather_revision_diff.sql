-- Days whose values the revision file changed.
WITH o AS (SELECT * FROM weather_lines WHERE src_file = 'weather_daily.csv' QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY src_line DESC) = 1),
n AS (SELECT * FROM weather_lines WHERE src_file = 'weather_revised.csv' QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY src_line DESC) = 1),
j AS (
    SELECT o.weather_date, o.prcp AS old_prcp, n.prcp AS new_prcp, o.tmax AS old_tmax, n.tmax AS new_tmax,
           CAST((o.prcp IS DISTINCT FROM n.prcp)::INT + (o.snow IS DISTINCT FROM n.snow)::INT + (o.snwd IS DISTINCT FROM n.snwd)::INT
                + (o.tmin IS DISTINCT FROM n.tmin)::INT + (o.tmax IS DISTINCT FROM n.tmax)::INT AS INTEGER) AS changed
    FROM o JOIN n ON o.weather_date = n.weather_date
)
SELECT * FROM j WHERE changed > 0
