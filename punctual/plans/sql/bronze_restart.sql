WITH {{ unlogged_csv_files }},
{{ landing_fields }},
names AS (
    SELECT file_name FROM files
    UNION SELECT file_name FROM bronze_files_log
    UNION SELECT _source_file FROM bronze_flights
),
facts AS (
    SELECT file_name,
        file_name IN (SELECT file_name FROM files) AS loaded_now,
        (SELECT count(*) FROM bronze_flights WHERE _source_file = names.file_name) AS old_rows,
        (SELECT count(*) FROM records JOIN files USING (file_id)
         WHERE files.file_name = names.file_name) AS new_rows
    FROM names
)
SELECT file_name,
       if(loaded_now, new_rows, old_rows) AS row_count,
       if(loaded_now, old_rows, 0) AS replaced_rows,
       loaded_now,
       loaded_now OR file_name IN (SELECT file_name FROM bronze_files_log) AS logged
FROM facts
