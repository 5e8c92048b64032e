-- gold_keys: one row per row of the four gold tables, with its key columns as text.
key_columns (table_name, names) AS (
    VALUES ('monthly_carrier_performance', ['flight_year', 'flight_month', 'op_carrier']),
           ('per_file_carrier', ['flight_year', 'flight_month', 'op_carrier']),
           ('yearly_route_reliability', ['flight_year', 'origin', 'dest']),
           ('per_file_route', ['flight_year', 'origin', 'dest'])
),
flight_keys AS (
    SELECT *, [year(fl_date)::VARCHAR, month(fl_date)::VARCHAR, op_carrier] AS of_carrier,
              [year(fl_date)::VARCHAR, origin, dest] AS of_route
    FROM silver_flights
),
gold_keys AS (
    SELECT 'monthly_carrier_performance' AS table_name, of_carrier AS parts, '' AS file_name
    FROM flight_keys WHERE {{ has_carrier_key }}
    UNION SELECT 'yearly_route_reliability', of_route, '' FROM flight_keys WHERE {{ has_route_key }}
    UNION SELECT 'per_file_carrier', of_carrier, _source_file FROM flight_keys
    UNION SELECT 'per_file_route', of_route, _source_file FROM flight_keys
)
