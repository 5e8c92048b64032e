WITH months AS (
    SELECT {{ carrier_key }}, year(fl_date) * 12 + month(fl_date) AS serial,
           count(*) AS n, sum(dep_delay) AS total, sum(dep_delay) / count(*) AS mean
    FROM silver_flights
    WHERE {{ has_carrier_key }} AND isfinite(dep_delay)
    GROUP BY ALL
)
SELECT flight_year, flight_month, op_carrier, n AS departures, mean AS avg_departure_delay,
    (SELECT mean FROM months WHERE op_carrier = this.op_carrier AND serial = this.serial - 1)
        AS previous_month_delay,
    (SELECT mean FROM months WHERE op_carrier = this.op_carrier AND serial = this.serial - 12)
        AS previous_year_delay,
    (SELECT sum(total) / sum(n) FROM months
     WHERE op_carrier = this.op_carrier AND serial BETWEEN this.serial - 11 AND this.serial)
        AS trailing_year_delay,
    (SELECT 1 + count(*) FROM months WHERE serial = this.serial AND mean > this.mean)::INT
        AS delay_rank
FROM months AS this
