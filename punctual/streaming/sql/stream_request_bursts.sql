WITH {{ decoded_messages }},
pauses AS (
    SELECT file_name, msg_time,
           epoch_us(msg_time)
               - lag(epoch_us(msg_time)) OVER (PARTITION BY file_name ORDER BY msg_time)
               AS pause
    FROM valid
),
bursts AS (
    SELECT *, count(*) FILTER (pause > 600000000)
        OVER (PARTITION BY file_name ORDER BY msg_time) AS burst
    FROM pauses
)
SELECT file_name, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS messages
FROM bursts
GROUP BY file_name, burst
HAVING count(*) >= 2
