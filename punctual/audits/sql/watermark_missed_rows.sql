WITH marked AS (
    SELECT *, _transformed_at <= {{ previous_run_time }} AND processed_at > {{ previous_run_time }}
        AS missed
    FROM silver_flights LEFT JOIN silver_files_log ON _source_file = file_name
    WHERE {{ has_carrier_key }}
)
SELECT {{ carrier_key }}, count(*) FILTER (missed) AS missed_rows,
       count(DISTINCT _source_file) FILTER (missed) AS missed_files,
       max(_transformed_at) > {{ previous_run_time }} AS heals
FROM marked
GROUP BY ALL
HAVING missed_rows > 0
