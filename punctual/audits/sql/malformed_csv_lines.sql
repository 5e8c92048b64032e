WITH {{ landing_fields }}
SELECT file_id, line_no, file_name,
       CASE WHEN line_text = header_text THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS problem,
       len(fields)::INT AS field_count, len(names)::INT AS header_fields, line_text
FROM records JOIN landing_files USING (file_id)
WHERE line_text = header_text OR len(fields) <> len(names)
