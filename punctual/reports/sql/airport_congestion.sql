WITH parsed AS (
    SELECT origin, fl_date, dep_delay, try_cast(regexp_extract(
        COLUMNS('crs_dep_time|taxi_out'), '^' || {{ decimal_pattern }} || '$'
    ) AS DOUBLE)
    FROM silver_flights
    WHERE fl_date IS NOT NULL AND origin IS NOT NULL AND cancelled IS DISTINCT FROM 1
),
flights AS (
    SELECT *, floor(crs_dep_time / 100) % 24 AS hour,
           count(*) OVER (PARTITION BY origin, fl_date, hour) AS traffic
    FROM parsed
    WHERE crs_dep_time BETWEEN 0 AND 2400
)
SELECT origin, pow(2, floor(log2(traffic)))::BIGINT AS traffic_level,
       count(DISTINCT (fl_date, hour)) AS hours,
       count(*) AS departures,
       avg(taxi_out) FILTER (isfinite(taxi_out)) AS avg_taxi_out,
       avg(dep_delay) FILTER (isfinite(dep_delay)) AS avg_departure_delay
FROM flights
GROUP BY ALL
