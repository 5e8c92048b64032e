SELECT _source_file, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (
           regexp_full_match(cell, {{ decimal_pattern }}) AND isfinite(try_cast(cell AS DOUBLE))
       ) AS number_count,
       max(length(cell))::INT AS max_length
FROM bronze_flights
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (_source_file, _ingested_at))))
GROUP BY ALL
