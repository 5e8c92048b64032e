files AS (
    SELECT * FROM landing_files
    WHERE ends_with(file_name, '.csv')
    QUALIFY file_id = min(file_id) OVER (PARTITION BY file_name)
)
