NOT regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
OR fl_date LIKE '0000%'
OR (fl_date IS NOT NULL AND try_cast(fl_date AS DATE) IS NULL)
OR list_bool_or(list_transform(
    [dep_delay, arr_delay, cancelled, diverted, carrier_delay, weather_delay, nas_delay,
     security_delay, late_aircraft_delay],
    lambda cell: NOT regexp_full_match(cell, {{ decimal_pattern }})
        AND NOT regexp_full_match(lower(cell), ' *(nan|[+-]?inf|[+-]?infinity) *')
))
