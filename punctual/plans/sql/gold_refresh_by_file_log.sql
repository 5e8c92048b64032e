SELECT {{ carrier_key }}, {{ carrier_measures }},
       bool_or(_source_file NOT IN (SELECT file_name FROM gold_files_log)) AS refreshed
FROM silver_flights
WHERE {{ has_carrier_key }}
  AND _source_file IN (
      SELECT file_name FROM gold_files_log UNION SELECT file_name FROM silver_files_log
  )
GROUP BY ALL
