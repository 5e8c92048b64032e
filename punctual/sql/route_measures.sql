count(*) AS total_flights_on_route,
avg(try_cast(air_time AS DOUBLE)) FILTER (
    regexp_full_match(air_time, {{ decimal_pattern }}) AND isfinite(try_cast(air_time AS DOUBLE))
) AS avg_air_time,
max(arr_delay) AS max_arrival_delay
