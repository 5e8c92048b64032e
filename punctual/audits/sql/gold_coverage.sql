SELECT _source_file, count(*) AS silver_rows, min(fl_date) AS first_date, max(fl_date) AS last_date,
       count(*) FILTER (NOT ({{ has_carrier_key }})) AS lost_to_carrier,
       count(*) FILTER (NOT ({{ has_route_key }})) AS lost_to_route,
       count(*) FILTER (NOT ({{ has_carrier_key }}) AND NOT ({{ has_route_key }})) AS lost_to_both
FROM silver_flights
GROUP BY ALL
