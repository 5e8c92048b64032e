WITH cells AS (
    UNPIVOT (
        SELECT _source_file, fl_date, dep_delay, arr_delay, cancelled, diverted, carrier_delay,
               weather_delay, nas_delay, security_delay, late_aircraft_delay
        FROM bronze_flights
    ) ON COLUMNS(* EXCLUDE (_source_file)) INTO NAME column_name VALUE cell
),
faults AS (
    SELECT *, CASE
        WHEN trim(cell, ' ') = '' THEN 'blank'
        WHEN column_name = 'fl_date' THEN CASE
            WHEN NOT regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR cell LIKE '0000%'
                THEN 'date_format'
            WHEN try_cast(cell AS DATE) IS NULL THEN 'no_such_day'
        END
        WHEN regexp_full_match(cell, {{ decimal_pattern }})
            THEN CASE WHEN isfinite(try_cast(cell AS DOUBLE)) IS NOT TRUE THEN 'not_finite' END
        WHEN regexp_full_match(lower(cell), ' *(nan|[+-]?inf(inity)?) *') THEN 'not_finite'
        WHEN regexp_full_match(replace(cell, ',', '.'), {{ decimal_pattern }}) THEN 'decimal_comma'
        ELSE 'not_a_number'
    END AS fault
    FROM cells
)
SELECT _source_file, column_name, fault, count(*) AS bad_values, min(cell) AS example
FROM faults
WHERE fault IS NOT NULL
GROUP BY ALL
