WITH operating_days AS (
    SELECT op_carrier, op_carrier_fl_num, origin, dest, fl_date, max(arr_delay) AS delay
    FROM silver_flights
    WHERE {{ has_flight_key }} AND isfinite(arr_delay)
    GROUP BY ALL
),
runs AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY op_carrier, op_carrier_fl_num, origin, dest ORDER BY fl_date
        )
        - row_number() OVER (
            PARTITION BY op_carrier, op_carrier_fl_num, origin, dest, delay >= 15 ORDER BY fl_date
        ) AS run
    FROM operating_days
)
SELECT op_carrier, op_carrier_fl_num, origin, dest, min(fl_date) AS first_day,
       max(fl_date) AS last_day, count(*)::INT AS late_days, sum(delay) AS delay_minutes
FROM runs
WHERE delay >= 15
GROUP BY op_carrier, op_carrier_fl_num, origin, dest, run
HAVING count(*) >= 3
