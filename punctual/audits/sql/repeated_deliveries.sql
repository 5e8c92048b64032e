WITH contents AS (
    SELECT file_id, file_name, list(line_text ORDER BY line_no) AS content, count(*) AS line_count
    FROM landing_lines JOIN landing_files USING (file_id)
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT file_id, file_name, first(file_id) OVER same AS original_file_id,
       first(file_name) OVER same AS original_file_name, line_count
FROM contents
WINDOW same AS (PARTITION BY content ORDER BY file_id)
QUALIFY file_id > original_file_id
