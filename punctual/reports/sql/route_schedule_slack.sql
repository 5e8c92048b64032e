WITH timed AS (
    SELECT *, try_cast(crs_elapsed_time AS DOUBLE) AS scheduled,
              try_cast(actual_elapsed_time AS DOUBLE) AS actual
    FROM silver_flights
    WHERE {{ has_route_key }} AND op_carrier IS NOT NULL
      AND regexp_full_match(crs_elapsed_time, {{ decimal_pattern }})
      AND regexp_full_match(actual_elapsed_time, {{ decimal_pattern }})
)
SELECT year(fl_date)::INT AS flight_year, op_carrier, origin, dest, count(*) AS flights,
       avg(scheduled) AS avg_scheduled_minutes, avg(actual) AS avg_actual_minutes,
       count(*) FILTER (actual > scheduled) AS overrun_flights,
       sum(if(actual > scheduled, actual - scheduled, 0)) AS overrun_minutes
FROM timed
WHERE scheduled > 0 AND actual > 0 AND isfinite(scheduled) AND isfinite(actual)
GROUP BY ALL
