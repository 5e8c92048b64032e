WITH entries AS (
    SELECT 'bronze' AS layer, 1 AS depth, * FROM bronze_files_log
    UNION ALL SELECT 'silver', 2, * FROM silver_files_log
    UNION ALL SELECT 'gold', 3, * FROM gold_files_log
),
proven AS (
    SELECT 'bronze' AS layer, file_name FROM entries WHERE depth > 1
    UNION SELECT 'silver', file_name FROM entries WHERE depth > 2
)
SELECT layer, file_name, processed_at, false AS added FROM entries
UNION ALL
SELECT layer, file_name, {{ run_time }}, true FROM proven ANTI JOIN entries USING (layer, file_name)
