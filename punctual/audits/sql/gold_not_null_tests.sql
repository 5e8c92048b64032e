WITH {{ gold_keys }},
tests AS (
    SELECT table_name, unnest(names) AS column_name, unnest([1, 2, 3]) AS place FROM key_columns
),
failures AS (
    SELECT table_name, column_name,
           count(*) FILTER (parts IS NOT NULL AND parts[place] IS NULL) AS failing_rows
    FROM tests LEFT JOIN gold_keys USING (table_name)
    GROUP BY ALL
)
SELECT *, failing_rows = 0 AS passed,
       max(failing_rows) OVER (PARTITION BY table_name) = 0 AS table_passed
FROM failures
