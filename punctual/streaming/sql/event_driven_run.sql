WITH {{ decoded_messages }},
requests AS (
    SELECT trim(file_name, ' ') AS target, msg_offset
    FROM valid
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY replace(event_id, ':', '_'))
),
matches AS (
    SELECT msg_offset, min(file_id) AS file_id
    FROM requests JOIN landing_files ON target IN (source_path, file_name)
    GROUP BY msg_offset
),
files AS (
    SELECT file_name, arg_min(file_id, msg_offset) AS file_id
    FROM matches JOIN landing_files USING (file_id)
    GROUP BY file_name
),
{{ loaded_rows }},
raw AS (SELECT * FROM loaded),
{{ cleaned_rows }}
SELECT {{ carrier_key }}, {{ carrier_measures }}
FROM accepted
WHERE {{ has_carrier_key }}
GROUP BY ALL
