WITH first_listings AS (
    SELECT *, listed_at > min(listed_at) OVER () AS announced
    FROM landing_files
    WHERE ends_with(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listed_at, file_id) = 1
)
SELECT file_name, source_path, listed_at, announced,
       CASE WHEN announced
            THEN concat_ws(':', file_name, floor(epoch(modified_at))::BIGINT, file_size)
       END AS event_id
FROM first_listings
