SELECT op_carrier, origin, dest, count(*) AS late_flights,
       (sum(count(*)) OVER ())::BIGINT AS all_late
FROM silver_flights
WHERE op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND isfinite(arr_delay) AND arr_delay >= 15
GROUP BY op_carrier, origin, dest
QUALIFY late_flights >= 0.002 * all_late
