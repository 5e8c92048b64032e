WITH usable AS (
    SELECT date_trunc('month', fl_date) AS first_day, op_carrier
    FROM silver_flights
    WHERE {{ has_carrier_key }}
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM usable
)
SELECT year(first_day)::INT AS flight_year, month(first_day)::INT AS flight_month,
       count(DISTINCT op_carrier) AS carrier_rows, count(op_carrier) AS total_flights,
       CASE WHEN carrier_rows = 0 THEN 'missing'
            WHEN carrier_rows < 60 THEN 'low'
            WHEN carrier_rows <= 80 THEN 'ok'
            ELSE 'high' END AS status
FROM calendar LEFT JOIN usable USING (first_day)
GROUP BY first_day
