-- waiting: the files that silver lacks. raw: their bronze rows.
waiting AS (
    SELECT file_name FROM bronze_files_log ANTI JOIN silver_files_log USING (file_name)
),
raw AS (
    SELECT * EXCLUDE (unnamed_27) FROM bronze_flights SEMI JOIN waiting ON _source_file = file_name
)
