WITH files AS (
    SELECT * FROM landing_files ANTI JOIN bronze_files_log USING (file_name)
    ORDER BY file_size DESC, file_id
    LIMIT 1
),
{{ loaded_rows }}
SELECT * FROM loaded
