WITH {{ first_requests }},
times AS (
    SELECT file_name, requested_at, bronze.processed_at AS bronze_at,
           silver.processed_at AS silver_at, gold.processed_at AS gold_at
    FROM bronze_files_log AS bronze
    FULL JOIN silver_files_log AS silver USING (file_name)
    FULL JOIN gold_files_log AS gold USING (file_name)
    LEFT JOIN first_requests USING (file_name)
)
SELECT *,
       (floor(epoch(bronze_at)) - floor(epoch(requested_at)))::BIGINT AS bronze_seconds,
       (floor(epoch(silver_at)) - floor(epoch(bronze_at)))::BIGINT AS silver_seconds,
       (floor(epoch(gold_at)) - floor(epoch(silver_at)))::BIGINT AS gold_seconds
FROM times
