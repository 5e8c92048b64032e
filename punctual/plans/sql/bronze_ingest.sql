WITH {{ unlogged_csv_files }},
{{ loaded_rows }}
SELECT * FROM loaded
