WITH loaded AS (
    SELECT {{ carrier_key }}, make_timestamp(epoch_us(_transformed_at))::DATE AS load_day,
           cancelled, dep_delay, weather_delay
    FROM silver_flights
    WHERE {{ has_carrier_key }}
),
versions AS (
    SELECT flight_year, flight_month, op_carrier, load_day AS valid_from,
           lead(load_day) OVER history AS valid_to, (row_number() OVER history)::INT AS version_no
    FROM (SELECT DISTINCT flight_year, flight_month, op_carrier, load_day FROM loaded)
    WINDOW history AS (PARTITION BY flight_year, flight_month, op_carrier ORDER BY load_day)
)
SELECT flight_year, flight_month, op_carrier, valid_from, valid_to, version_no,
       {{ carrier_measures }}
FROM versions JOIN loaded USING (flight_year, flight_month, op_carrier)
WHERE load_day <= valid_from
GROUP BY ALL
