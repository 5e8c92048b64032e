WITH {{ first_requests }}
SELECT request.file_name, requested_at, processed_at,
       if(entry.file_name IS NULL, 'not_loaded', 'late') AS status
FROM first_requests AS request
LEFT JOIN bronze_files_log AS entry ON request.file_name = entry.file_name
WHERE entry.file_name IS NULL OR processed_at > requested_at + INTERVAL 40 MINUTE
