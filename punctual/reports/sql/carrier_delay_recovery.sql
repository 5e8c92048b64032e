SELECT year(fl_date)::INT AS flight_year, op_carrier,
       CASE WHEN dep_delay < 30 THEN 15 WHEN dep_delay < 60 THEN 30
            WHEN dep_delay < 120 THEN 60 ELSE 120 END AS delay_band,
       count(*) AS flights,
       avg(dep_delay) AS avg_departure_delay,
       avg(dep_delay - arr_delay) AS avg_minutes_regained,
       avg((arr_delay < 15)::INT) AS on_time_share
FROM silver_flights
WHERE {{ has_carrier_key }} AND isfinite(dep_delay) AND isfinite(arr_delay) AND dep_delay >= 15
GROUP BY ALL
