{{ decoded_messages }},
first_requests AS (
    SELECT string_split(trim(file_name, ' '), '/')[-1] AS file_name, min(msg_time) AS requested_at
    FROM valid
    GROUP BY 1
)
