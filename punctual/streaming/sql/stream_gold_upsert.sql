SELECT {{ route_key }}, {{ route_measures }}
FROM silver_flights
WHERE {{ has_route_key }}
GROUP BY ALL
