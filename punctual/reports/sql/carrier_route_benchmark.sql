WITH cells AS (
    SELECT {{ carrier_key }}, origin, dest, count(*) AS n, sum(arr_delay) AS total
    FROM silver_flights
    WHERE {{ has_route_key }} AND op_carrier IS NOT NULL AND isfinite(arr_delay)
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT sum(total) / sum(n) FROM cells
        WHERE flight_year = own.flight_year AND flight_month = own.flight_month
          AND origin = own.origin AND dest = own.dest AND op_carrier <> own.op_carrier
    ) AS rivals
    FROM cells AS own
)
SELECT flight_year, op_carrier, sum(n)::BIGINT AS arrivals,
       sum(if(rivals IS NULL, 0, n))::BIGINT AS compared_arrivals,
       sum(total) FILTER (rivals IS NOT NULL) / nullif(compared_arrivals, 0) AS own_delay,
       sum(n * rivals) / nullif(compared_arrivals, 0) AS rival_delay
FROM compared
GROUP BY flight_year, op_carrier
