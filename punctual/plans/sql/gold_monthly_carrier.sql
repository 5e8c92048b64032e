SELECT {{ carrier_key }}, {{ carrier_measures }}, {{ run_time }} AS _aggregated_at
FROM silver_flights
WHERE {{ has_carrier_key }}
GROUP BY ALL
