WITH routes AS (
    SELECT {{ route_key }}, count(*) AS total_flights,
           count(*) FILTER (cancelled = 1 OR diverted = 1
                            OR (isfinite(arr_delay) AND arr_delay >= 15))
               AS disrupted_flights
    FROM silver_flights
    WHERE {{ has_route_key }}
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT flight_year, origin, dest,
       (row_number() OVER (
           PARTITION BY flight_year
           ORDER BY disrupted_flights / total_flights DESC, total_flights DESC, origin, dest
       ))::INT AS place,
       total_flights, disrupted_flights, disrupted_flights / total_flights AS disrupted_share
FROM routes
QUALIFY place <= 10
