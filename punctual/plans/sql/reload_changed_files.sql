WITH newest AS (
    SELECT * FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_id) = 1
),
files AS (
    SELECT * FROM newest JOIN silver_files_log USING (file_name) WHERE processed_at < modified_at
),
{{ loaded_rows }},
raw AS (SELECT * FROM loaded),
{{ cleaned_rows }},
fates AS (
    SELECT *, false AS was_there, true AS stays FROM accepted
    UNION ALL BY NAME
    SELECT *, true AS was_there, _source_file NOT IN (SELECT file_name FROM files) AS stays
    FROM silver_flights
)
SELECT {{ carrier_key }},
    CASE WHEN NOT bool_or(was_there) THEN 'inserted'
         WHEN NOT bool_or(stays) THEN 'deleted'
         ELSE 'replaced' END AS change_type,
    count(*) FILTER (was_there) AS flights_before,
    count(*) FILTER (stays) AS total_flights,
    sum(cancelled) FILTER (stays) AS cancelled_flights,
    avg(dep_delay) FILTER (stays) AS avg_departure_delay,
    sum(weather_delay) FILTER (stays) AS total_weather_delay_mins
FROM fates
WHERE {{ has_carrier_key }}
GROUP BY ALL
HAVING bool_or(was_there <> stays)
