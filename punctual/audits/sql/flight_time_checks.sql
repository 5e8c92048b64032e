WITH parsed AS (
    SELECT _source_file, dep_delay, arr_delay, try_cast(regexp_extract(
        COLUMNS('_time$|^wheels_|^taxi_'), '^' || {{ decimal_pattern }} || '$'
    ) AS DOUBLE)
    FROM silver_flights
),
numbers AS (
    SELECT _source_file,
           list_filter([COLUMNS(* EXCLUDE (_source_file))], lambda n: isfinite(n))[1] AS "\0"
    FROM parsed
),
minutes AS (
    SELECT COLUMNS('_source_file|_delay|^taxi_|air_time|_elapsed_time'),
           list_transform(
               [COLUMNS('.*(?:dep|arr)_time|wheels_.*')],
               lambda hhmm: if(hhmm BETWEEN 0 AND 2400, floor(hhmm / 100) * 60 + hhmm % 100, NULL)
           )[1] AS "\0"
    FROM numbers
),
balances AS (
    SELECT _source_file, count(*) OVER (PARTITION BY _source_file) AS file_rows, unnest([
        {rule_name: 'departure_delay', gap: dep_time - crs_dep_time - dep_delay},
        {rule_name: 'taxi_out', gap: wheels_off - dep_time - taxi_out},
        {rule_name: 'taxi_in', gap: arr_time - wheels_on - taxi_in},
        {rule_name: 'arrival_delay', gap: arr_time - crs_arr_time - arr_delay},
        {rule_name: 'elapsed_parts', gap: taxi_out + air_time + taxi_in - actual_elapsed_time},
        {rule_name: 'elapsed_delays',
         gap: actual_elapsed_time - crs_elapsed_time - (arr_delay - dep_delay)}
    ], recursive := true)
    FROM minutes
)
SELECT _source_file, rule_name, count(*) AS failing_rows, file_rows
FROM balances
WHERE abs(if(rule_name LIKE 'elapsed%', gap, gap - 1440 * floor(gap / 1440 + 0.5))) > 0.5
GROUP BY ALL
