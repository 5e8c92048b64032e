SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, dep_delay, arr_delay, cancelled,
       diverted, _source_file, _transformed_at
FROM silver_flights
WHERE {{ has_flight_key }}
QUALIFY row_number() OVER (
    PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest
    ORDER BY _transformed_at DESC, _source_file DESC, arr_delay DESC NULLS LAST,
             dep_delay DESC NULLS LAST, cancelled DESC NULLS LAST, diverted DESC NULLS LAST
) = 1
