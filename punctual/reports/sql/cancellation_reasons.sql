WITH flights AS (
    SELECT {{ carrier_key }}, cancelled, cancellation_code
    FROM silver_flights
    WHERE {{ has_carrier_key }}
),
months AS (
    SELECT flight_year, flight_month, op_carrier,
           count(*) AS all_flights, count(*) FILTER (cancelled = 1) AS all_cancelled
    FROM flights
    GROUP BY ALL
)
SELECT flight_year, flight_month, op_carrier,
       CASE cancellation_code
           WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'nas'
           WHEN 'D' THEN 'security' ELSE 'unknown'
       END AS reason,
       count(*) AS cancelled_flights,
       count(*) / any_value(all_cancelled) AS cancellation_share,
       count(*) / any_value(all_flights) AS flight_share
FROM flights JOIN months USING (flight_year, flight_month, op_carrier)
WHERE cancelled = 1
GROUP BY ALL
