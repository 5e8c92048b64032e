WITH per_file AS (
    SELECT _source_file, {{ carrier_key }}, count(*) AS flights FROM silver_flights GROUP BY ALL
)
SELECT flight_year, flight_month, op_carrier, count(*) AS gold_rows,
       sum(flights)::BIGINT AS total_flights,
       first(_source_file ORDER BY flights DESC, _source_file) AS largest_file,
       max(flights) AS largest_file_flights
FROM per_file
GROUP BY ALL
HAVING count(*) > 1
