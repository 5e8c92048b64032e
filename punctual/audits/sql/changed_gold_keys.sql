WITH keyed AS (
    SELECT 'monthly_carrier_performance' AS table_name, {{ carrier_key }}, _transformed_at
    FROM silver_flights WHERE {{ has_carrier_key }}
    UNION ALL BY NAME
    SELECT 'yearly_route_reliability' AS table_name, {{ route_key }}, _transformed_at
    FROM silver_flights WHERE {{ has_route_key }}
)
SELECT table_name, flight_year, flight_month, op_carrier, origin, dest,
       count(*) FILTER (_transformed_at > {{ previous_run_time }}) AS new_rows,
       count(*) FILTER (_transformed_at <= {{ previous_run_time }}) AS old_rows
FROM keyed
GROUP BY ALL
HAVING new_rows > 0
