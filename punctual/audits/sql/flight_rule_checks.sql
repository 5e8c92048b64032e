WITH usable AS (
    SELECT _source_file, origin, dest,
           count(*) OVER (PARTITION BY _source_file) AS file_rows,
           if(isfinite(COLUMNS('^(.*_delay|cancelled|diverted)$')),
              COLUMNS('^(.*_delay|cancelled|diverted)$'), NULL) AS "\1"
    FROM silver_flights
),
broken AS (
    SELECT _source_file, file_rows, unnest([
        CASE WHEN cancelled IS NULL OR diverted IS NULL
               OR cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN cancelled = 1 AND arr_delay IS NOT NULL THEN 'cancelled_but_arrived' END,
        CASE WHEN cancelled = 0 AND diverted = 0 AND dep_delay + arr_delay IS NULL
             THEN 'flown_without_delay' END,
        CASE WHEN carrier_delay < 0 OR weather_delay < 0 OR nas_delay < 0 OR security_delay < 0
               OR late_aircraft_delay < 0 THEN 'negative_cause' END,
        CASE WHEN arr_delay >= 15 AND abs(
                 carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
                 - arr_delay) > 0.5 THEN 'causes_differ' END,
        CASE WHEN origin = dest THEN 'same_airport' END
    ]) AS rule_name
    FROM usable
)
SELECT _source_file, rule_name, count(*) AS failing_rows, file_rows
FROM broken
WHERE rule_name IS NOT NULL
GROUP BY ALL
