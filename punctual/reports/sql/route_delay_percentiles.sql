WITH routes AS (
    SELECT {{ route_key }}, count(*) AS arrivals, list(arr_delay ORDER BY arr_delay) AS delays
    FROM silver_flights
    WHERE {{ has_route_key }} AND isfinite(arr_delay)
    GROUP BY ALL
)
SELECT flight_year, origin, dest, arrivals,
       delays[(50 * arrivals + 99) // 100] AS p50_delay,
       delays[(90 * arrivals + 99) // 100] AS p90_delay,
       delays[(99 * arrivals + 99) // 100] AS p99_delay
FROM routes
