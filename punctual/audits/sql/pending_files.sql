WITH waiting AS (
    SELECT 'bronze' AS layer, file_name
    FROM landing_files ANTI JOIN bronze_files_log USING (file_name)
    WHERE ends_with(file_name, '.csv')
    UNION SELECT 'silver', file_name
    FROM bronze_files_log ANTI JOIN silver_files_log USING (file_name)
    UNION SELECT 'gold', file_name
    FROM silver_files_log ANTI JOIN gold_files_log USING (file_name)
)
SELECT *, row_number() OVER (PARTITION BY layer ORDER BY file_name) AS queue_position FROM waiting
