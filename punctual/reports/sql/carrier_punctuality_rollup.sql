WITH flights AS (
    SELECT {{ carrier_key }}, cancelled, diverted, if(isfinite(arr_delay), arr_delay, NULL) AS delay
    FROM silver_flights
    WHERE {{ has_carrier_key }}
)
SELECT CASE grouping(op_carrier, flight_year, flight_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'carrier' ELSE 'all' END AS grain,
       op_carrier, flight_year, flight_month, count(*) AS total_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (diverted = 1) AS diverted_flights,
       count(delay) AS arrivals, avg((delay < 15)::INT) AS on_time_share,
       avg(delay) AS avg_arrival_delay
FROM flights
GROUP BY ROLLUP (op_carrier, flight_year, flight_month)
HAVING count(*) > 0
