WITH departures AS (
    SELECT *, if(isfinite(dep_delay), dep_delay, NULL) AS delay,
           if(regexp_full_match(crs_dep_time, {{ decimal_pattern }}),
              try_cast(crs_dep_time AS DOUBLE), NULL)
               AS hhmm
    FROM silver_flights
    WHERE fl_date IS NOT NULL AND origin IS NOT NULL
)
SELECT origin, isodow(fl_date)::INT AS weekday_no,
       CASE WHEN hhmm BETWEEN 0 AND 2400 THEN floor(hhmm / 100)::INT % 24 END AS dep_hour,
       count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       avg(delay) AS avg_departure_delay, avg((delay >= 15)::INT) AS late_share
FROM departures
GROUP BY ALL
