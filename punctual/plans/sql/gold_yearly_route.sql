SELECT {{ route_key }}, {{ route_measures }}, {{ run_time }} AS _aggregated_at
FROM silver_flights
WHERE {{ has_route_key }}
GROUP BY ALL
