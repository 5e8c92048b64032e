-- messages: the topic with its fields and the reason for a rejection. valid: those without one.
objects AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
             THEN payload END AS body
    FROM ingest_requests
),
decoded AS (
    SELECT *,
        CASE WHEN json_type(body, '$.event_id') = 'VARCHAR'
             THEN body ->> 'event_id' END AS event_id,
        CASE WHEN json_type(body, '$.file_name') = 'VARCHAR'
             THEN body ->> 'file_name' END AS file_name,
        CASE WHEN json_type(body, '$.source_path') = 'VARCHAR'
             THEN body ->> 'source_path' END AS source_path,
        CASE WHEN json_type(body, '$.created_at') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> 'created_at' AS BIGINT) END AS created_at
    FROM objects
),
messages AS (
    SELECT *, CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN body IS NULL THEN 'malformed'
        WHEN coalesce(event_id, '') = '' THEN 'no_event_id'
        WHEN coalesce(file_name, '') = '' THEN 'no_file_name'
    END AS reason
    FROM decoded
),
valid AS (
    SELECT * FROM messages WHERE reason IS NULL
)
