WITH causes AS (
    SELECT {{ carrier_key }},
           unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
           unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
               AS delay
    FROM silver_flights
    WHERE {{ has_carrier_key }}
),
totals AS (
    SELECT flight_year, flight_month, op_carrier, cause,
           count(*) FILTER (isfinite(delay) AND delay > 0) AS delayed_flights,
           sum(if(isfinite(delay) AND delay > 0, delay, 0)) AS delay_minutes
    FROM causes
    GROUP BY ALL
)
SELECT *, delay_minutes / nullif(
    sum(delay_minutes) OVER (PARTITION BY flight_year, flight_month, op_carrier), 0
) AS minutes_share
FROM totals
