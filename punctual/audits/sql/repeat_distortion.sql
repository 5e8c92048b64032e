WITH reports AS (
    SELECT *, NOT ({{ has_flight_key }}) OR 1 = row_number() OVER (
        PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest
        ORDER BY _transformed_at DESC, _source_file DESC, arr_delay DESC NULLS LAST,
                 dep_delay DESC NULLS LAST, cancelled DESC NULLS LAST, diverted DESC NULLS LAST
    ) AS is_current
    FROM silver_flights
    WHERE {{ has_carrier_key }}
)
SELECT {{ carrier_key }},
       count(*) AS published_flights,
       sum(cancelled) AS published_cancelled,
       avg(dep_delay) AS published_departure_delay,
       count(*) FILTER (is_current) AS current_flights,
       sum(cancelled) FILTER (is_current) AS current_cancelled,
       avg(dep_delay) FILTER (is_current) AS current_departure_delay
FROM reports
GROUP BY ALL
HAVING published_flights > current_flights
