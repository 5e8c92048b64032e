WITH {{ unlogged_csv_files }},
{{ landing_fields }},
cells AS (
    SELECT file_id, unnest(names) AS column_name, nullif(unnest(fields), '') AS cell FROM records
    UNION ALL
    SELECT file_id, unnest(names), NULL FROM headers
),
profiles AS (
    SELECT file_id, column_name, count(cell) AS filled_rows,
           count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
    FROM cells
    WHERE NOT list_contains(['', 'unnamed: 27'] || {{ flight_columns }}, column_name)
    GROUP BY ALL
)
SELECT file_name AS _source_file, column_name, filled_rows, distinct_values, max_length
FROM profiles JOIN files USING (file_id)
