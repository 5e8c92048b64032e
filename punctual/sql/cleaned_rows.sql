-- checked: the rows of the table `raw` with their bad columns. accepted: the good ones, typed.
checked AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN NOT regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               OR fl_date LIKE '0000%'
               OR (fl_date IS NOT NULL AND try_cast(fl_date AS DATE) IS NULL) THEN 'fl_date' END,
        list_aggregate(list_transform(
            list_filter(
                map_entries(MAP {
                    'dep_delay': dep_delay,
                    'arr_delay': arr_delay,
                    'cancelled': cancelled,
                    'diverted': diverted,
                    'carrier_delay': carrier_delay,
                    'weather_delay': weather_delay,
                    'nas_delay': nas_delay,
                    'security_delay': security_delay,
                    'late_aircraft_delay': late_aircraft_delay
                }),
                lambda cell: NOT regexp_full_match(cell.value, {{ decimal_pattern }})
                    OR NOT isfinite(try_cast(cell.value AS DOUBLE))
            ),
            lambda cell: cell.key
        ), 'string_agg', ',')
    ) AS bad_columns
    FROM raw
),
accepted AS (
    SELECT * EXCLUDE (bad_columns) REPLACE (
        try_cast(fl_date AS DATE) AS fl_date,
        try_cast(dep_delay AS DOUBLE) AS dep_delay,
        try_cast(arr_delay AS DOUBLE) AS arr_delay,
        try_cast(cancelled AS DOUBLE) AS cancelled,
        try_cast(diverted AS DOUBLE) AS diverted,
        coalesce(try_cast(carrier_delay AS DOUBLE), 0) AS carrier_delay,
        coalesce(try_cast(weather_delay AS DOUBLE), 0) AS weather_delay,
        coalesce(try_cast(nas_delay AS DOUBLE), 0) AS nas_delay,
        coalesce(try_cast(security_delay AS DOUBLE), 0) AS security_delay,
        coalesce(try_cast(late_aircraft_delay AS DOUBLE), 0) AS late_aircraft_delay
    ), {{ run_time }} AS _transformed_at
    FROM checked
    WHERE bad_columns = ''
)
