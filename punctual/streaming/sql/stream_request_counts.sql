WITH {{ decoded_messages }},
timed AS (
    SELECT *, floor(epoch(msg_time))::BIGINT AS arrived, coalesce(created_at, arrived) AS created
    FROM valid
)
SELECT to_timestamp(floor(created / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(DISTINCT event_id) AS events, count(DISTINCT file_name) AS files,
       max(arrived - created) AS max_lag_seconds
FROM timed
GROUP BY ALL
