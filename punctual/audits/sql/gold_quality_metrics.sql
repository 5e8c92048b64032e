WITH {{ gold_keys }},
metrics AS (
    SELECT table_name, count(parts) AS total_rows,
        100 * ((count(parts[1]) = total_rows)::INT + (count(parts[2]) = total_rows)::INT
               + (count(parts[3]) = total_rows)::INT) / 3 AS validity_pct,
        if(total_rows = 0, 100, 100 * count(DISTINCT parts) / total_rows) AS uniqueness_pct,
        if(total_rows = 0, 100, 100 * count(*) FILTER (list_count(parts) = 3) / total_rows)
            AS completeness_pct
    FROM key_columns LEFT JOIN gold_keys USING (table_name)
    GROUP BY table_name
)
SELECT *, least(validity_pct, uniqueness_pct, completeness_pct) = 100 AS meets_threshold
FROM metrics
