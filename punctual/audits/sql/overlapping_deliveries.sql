WITH reports AS (
    SELECT *,
        count(*) OVER (PARTITION BY _source_file) AS file_rows,
        first_value(_source_file) OVER (
            PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest
            ORDER BY _transformed_at, _source_file
        ) AS first_file
    FROM silver_flights
)
SELECT _source_file AS file_name, first_file,
       count(DISTINCT (fl_date, op_carrier, op_carrier_fl_num, origin, dest)) AS shared_flights,
       count(*) AS shared_rows, file_rows, count(*) / file_rows AS shared_share
FROM reports
WHERE {{ has_flight_key }} AND _source_file <> first_file
GROUP BY _source_file, first_file, file_rows
