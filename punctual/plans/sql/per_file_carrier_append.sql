SELECT _source_file, {{ carrier_key }}, {{ carrier_measures }}, {{ run_time }} AS _aggregated_at
FROM silver_flights
WHERE _source_file IN (
    SELECT file_name FROM silver_files_log EXCEPT SELECT file_name FROM gold_files_log
)
GROUP BY ALL
