SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, count(*) AS copies,
       count(DISTINCT _source_file) AS files,
       count(DISTINCT (dep_delay, arr_delay, cancelled, diverted)) AS versions,
       min(_transformed_at) AS first_loaded_at, max(_transformed_at) AS last_loaded_at
FROM silver_flights
WHERE {{ has_flight_key }}
GROUP BY ALL
HAVING count(*) > 1
