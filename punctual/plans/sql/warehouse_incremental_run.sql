WITH {{ unlogged_csv_files }},
{{ loaded_rows }},
final_bronze AS (
    SELECT * FROM loaded
    UNION ALL BY NAME
    SELECT * EXCLUDE (unnamed_27) FROM bronze_flights ANTI JOIN files ON _source_file = file_name
),
waiting AS (
    (SELECT file_name FROM bronze_files_log UNION SELECT file_name FROM files)
    EXCEPT SELECT file_name FROM silver_files_log
),
raw AS (SELECT * FROM final_bronze SEMI JOIN waiting ON _source_file = file_name),
{{ cleaned_rows }},
final_silver AS (
    SELECT * FROM accepted
    UNION ALL BY NAME
    SELECT * FROM silver_flights ANTI JOIN waiting ON _source_file = file_name
),
recomputed AS (
    SELECT {{ route_key }}, {{ route_measures }}, {{ run_time }} AS _aggregated_at
    FROM final_silver
    WHERE {{ has_route_key }}
    GROUP BY ALL
    HAVING max(_transformed_at) > {{ previous_run_time }}
),
earlier AS (
    SELECT {{ route_key }}, {{ route_measures }}, {{ previous_run_time }} AS _aggregated_at
    FROM silver_flights
    WHERE {{ has_route_key }} AND _transformed_at <= {{ previous_run_time }}
    GROUP BY ALL
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM earlier ANTI JOIN recomputed USING (flight_year, origin, dest)
