WITH marked AS (
    SELECT *,
        _source_file NOT IN (SELECT file_name FROM silver_files_log)
        OR 1 = rank() OVER (
            PARTITION BY _source_file ORDER BY _transformed_at DESC, _ingested_at DESC
        ) AS stays
    FROM silver_flights
),
removed AS (
    SELECT {{ carrier_key }}, count(*) FILTER (NOT stays) AS removed_flights
    FROM marked GROUP BY ALL
),
remaining AS (
    SELECT {{ carrier_key }}, {{ carrier_measures }} FROM marked WHERE stays GROUP BY ALL
)
SELECT flight_year, flight_month, op_carrier, total_flights, removed_flights, cancelled_flights,
       avg_departure_delay, total_weather_delay_mins
FROM remaining JOIN removed USING (flight_year, flight_month, op_carrier)
