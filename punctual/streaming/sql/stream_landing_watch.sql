WITH first_listings AS (
    SELECT concat_ws(':', file_name, floor(epoch(modified_at))::BIGINT, file_size) AS event_id,
           file_name, source_path, file_size, floor(epoch(listed_at))::BIGINT AS created_at
    FROM landing_files
    WHERE ends_with(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listed_at, file_id) = 1
)
SELECT *, to_json(first_listings)::VARCHAR AS payload FROM first_listings
