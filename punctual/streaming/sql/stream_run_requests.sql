WITH {{ decoded_messages }}
SELECT 'kafka_' || replace(event_id, ':', '_') AS run_id, event_id, file_name,
       coalesce(source_path, '') AS source_path, msg_offset
FROM valid
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY run_id)
