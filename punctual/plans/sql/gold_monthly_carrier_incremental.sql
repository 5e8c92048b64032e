SELECT {{ carrier_key }}, {{ carrier_measures }},
       if(max(_transformed_at) > {{ previous_run_time }}, {{ run_time }}, {{ previous_run_time }})
           AS _aggregated_at
FROM silver_flights
WHERE {{ has_carrier_key }}
GROUP BY ALL
