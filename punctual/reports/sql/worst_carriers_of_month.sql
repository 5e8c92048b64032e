WITH carriers AS (
    SELECT op_carrier, 6 AS flight_month, {{ carrier_measures }}
    FROM silver_flights
    WHERE year(fl_date) = 2018 AND month(fl_date) = 6 AND op_carrier IS NOT NULL
    GROUP BY op_carrier
)
SELECT (row_number() OVER (ORDER BY avg_departure_delay DESC NULLS FIRST, op_carrier))::INT
           AS place, *
FROM carriers
QUALIFY place <= 10
