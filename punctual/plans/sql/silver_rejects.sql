WITH raw AS (SELECT * EXCLUDE (unnamed_27) FROM bronze_flights),
{{ cleaned_rows }}
SELECT * FROM checked WHERE bad_columns <> ''
