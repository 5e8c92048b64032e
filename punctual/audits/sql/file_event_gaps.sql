WITH {{ first_requests }},
listed AS (
    SELECT file_name, min(listed_at) AS listed_at FROM landing_files GROUP BY file_name
)
SELECT file_name, if(listed_at IS NULL, 'vanished', 'unannounced') AS gap, listed_at, requested_at
FROM listed FULL JOIN first_requests USING (file_name)
WHERE file_name NOT IN (SELECT file_name FROM bronze_files_log)
  AND (listed_at IS NULL OR (requested_at IS NULL AND ends_with(file_name, '.csv')))
