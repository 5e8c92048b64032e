WITH {{ waiting_rows }},
counts AS (
    SELECT file_name, count(_source_file) AS bronze_rows, count(*) FILTER (
        {{ is_unreadable }}
    ) AS bad_rows
    FROM waiting LEFT JOIN raw ON _source_file = file_name
    GROUP BY file_name
)
SELECT file_name, if(bad_rows = 0, 'loaded', 'refused') AS status, bronze_rows, bad_rows,
       if(bad_rows = 0, bronze_rows, 0) AS silver_rows
FROM counts
