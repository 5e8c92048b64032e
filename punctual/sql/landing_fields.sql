-- headers: the first non-blank line of each file. records: the later ones, split into fields.
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1), lambda field: trim(field, '"')
    ) AS fields
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
),
headers AS (
    SELECT file_id, line_no AS header_no, line_text AS header_text,
           list_transform(fields, lambda field: lower(field)) AS names
    FROM split_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
),
records AS (
    SELECT * FROM split_lines JOIN headers USING (file_id) WHERE line_no > header_no
)
