files AS (
    SELECT * FROM landing_files ANTI JOIN bronze_files_log USING (file_name)
    WHERE ends_with(file_name, '.csv')
    QUALIFY file_id = min(file_id) OVER (PARTITION BY file_name)
)
