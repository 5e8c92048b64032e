WITH facts AS (
    SELECT 'bronze' AS layer, _source_file AS file_name, _ingested_at AS stamp FROM bronze_flights
    UNION ALL SELECT 'silver', _source_file, _transformed_at FROM silver_flights
    UNION ALL SELECT 'bronze', file_name, NULL FROM bronze_files_log
    UNION ALL SELECT 'silver', file_name, NULL FROM silver_files_log
)
SELECT layer, file_name, count(stamp) AS row_count, count(DISTINCT stamp) AS loads,
       CASE WHEN count(*) = row_count THEN 'unlogged'
            WHEN row_count = 0 THEN 'no_rows'
            WHEN loads > 1 THEN 'loaded_again'
            ELSE 'ok' END AS status
FROM facts
GROUP BY layer, file_name
