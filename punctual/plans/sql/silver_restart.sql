WITH {{ waiting_rows }},
{{ cleaned_rows }},
final_rows AS (
    SELECT _source_file, _transformed_at FROM accepted
    UNION ALL
    SELECT _source_file, _transformed_at
    FROM silver_flights ANTI JOIN waiting ON _source_file = file_name
),
names AS (
    SELECT file_name FROM waiting
    UNION SELECT file_name FROM silver_files_log
    UNION SELECT _source_file FROM final_rows
)
SELECT file_name,
    (SELECT count(*) FROM final_rows WHERE _source_file = names.file_name) AS row_count,
    (SELECT count(*) FROM silver_flights JOIN waiting ON _source_file = waiting.file_name
     WHERE _source_file = names.file_name) AS replaced_rows,
    file_name IN (SELECT file_name FROM waiting) AS loaded_now,
    (SELECT max(_transformed_at) FROM final_rows WHERE _source_file = names.file_name)
        AS last_transformed_at
FROM names
