WITH {{ all_csv_files }},
{{ loaded_rows }},
raw AS (SELECT * FROM loaded),
{{ cleaned_rows }}
SELECT file_name,
    (SELECT count(*) FROM loaded WHERE _source_file = file_name) AS bronze_rows,
    (SELECT count(*) FROM accepted WHERE _source_file = file_name) AS silver_rows,
    (SELECT count(*) FROM checked WHERE _source_file = file_name AND bad_columns <> '')
        AS rejected_rows,
    (SELECT count(DISTINCT (year(fl_date), month(fl_date), op_carrier))
     FROM accepted WHERE _source_file = file_name) AS carrier_rows,
    (SELECT count(DISTINCT (year(fl_date), origin, dest))
     FROM accepted WHERE _source_file = file_name) AS route_rows
FROM files
