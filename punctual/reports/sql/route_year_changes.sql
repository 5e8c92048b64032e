WITH flights AS (
    SELECT {{ route_key }}, if(isfinite(arr_delay), arr_delay, NULL) AS delay
    FROM silver_flights
    WHERE {{ has_route_key }}
),
compared AS (
    SELECT flight_year AS this_year FROM flights INTERSECT SELECT flight_year + 1 FROM flights
)
SELECT this_year AS flight_year, origin, dest,
       CASE WHEN min(flight_year) = this_year THEN 'opened'
            WHEN max(flight_year) < this_year THEN 'closed'
            ELSE 'continued' END AS status,
       count(*) FILTER (flight_year = this_year) AS flights,
       count(*) FILTER (flight_year < this_year) AS previous_flights,
       avg(delay) FILTER (flight_year = this_year) AS avg_arrival_delay,
       avg(delay) FILTER (flight_year < this_year) AS previous_arrival_delay
FROM flights JOIN compared ON this_year - flight_year IN (0, 1)
GROUP BY this_year, origin, dest
