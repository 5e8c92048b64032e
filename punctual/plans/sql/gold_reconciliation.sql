-- Silver only gains rows, so a key differs exactly if it has rows that gold doesn't count.
WITH flights AS (
    SELECT *, _transformed_at <= {{ previous_run_time }} AS is_counted FROM silver_flights
),
counts AS (
    SELECT 'monthly_carrier_performance' AS table_name, {{ carrier_key }},
           count(*) FILTER (is_counted) AS gold_flights, count(*) AS silver_flights
    FROM flights WHERE {{ has_carrier_key }} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'yearly_route_reliability' AS table_name, {{ route_key }},
           count(*) FILTER (is_counted) AS gold_flights, count(*) AS silver_flights
    FROM flights WHERE {{ has_route_key }} GROUP BY ALL
)
SELECT table_name, flight_year, flight_month, op_carrier, origin, dest,
       CASE WHEN gold_flights = 0 THEN 'missing' ELSE 'stale' END AS status,
       gold_flights, silver_flights
FROM counts
WHERE gold_flights < silver_flights
