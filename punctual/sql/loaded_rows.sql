-- loaded: the bronze rows of the landing files in the table `files`.
{{ landing_fields }},
loaded AS (
    SELECT
        nullif(fields[list_position(names, 'fl_date')], '') AS fl_date,
        nullif(fields[list_position(names, 'op_carrier')], '') AS op_carrier,
        nullif(fields[list_position(names, 'op_carrier_fl_num')], '') AS op_carrier_fl_num,
        nullif(fields[list_position(names, 'origin')], '') AS origin,
        nullif(fields[list_position(names, 'dest')], '') AS dest,
        nullif(fields[list_position(names, 'crs_dep_time')], '') AS crs_dep_time,
        nullif(fields[list_position(names, 'dep_time')], '') AS dep_time,
        nullif(fields[list_position(names, 'dep_delay')], '') AS dep_delay,
        nullif(fields[list_position(names, 'taxi_out')], '') AS taxi_out,
        nullif(fields[list_position(names, 'wheels_off')], '') AS wheels_off,
        nullif(fields[list_position(names, 'wheels_on')], '') AS wheels_on,
        nullif(fields[list_position(names, 'taxi_in')], '') AS taxi_in,
        nullif(fields[list_position(names, 'crs_arr_time')], '') AS crs_arr_time,
        nullif(fields[list_position(names, 'arr_time')], '') AS arr_time,
        nullif(fields[list_position(names, 'arr_delay')], '') AS arr_delay,
        nullif(fields[list_position(names, 'cancelled')], '') AS cancelled,
        nullif(fields[list_position(names, 'cancellation_code')], '') AS cancellation_code,
        nullif(fields[list_position(names, 'diverted')], '') AS diverted,
        nullif(fields[list_position(names, 'crs_elapsed_time')], '') AS crs_elapsed_time,
        nullif(fields[list_position(names, 'actual_elapsed_time')], '') AS actual_elapsed_time,
        nullif(fields[list_position(names, 'air_time')], '') AS air_time,
        nullif(fields[list_position(names, 'distance')], '') AS distance,
        nullif(fields[list_position(names, 'carrier_delay')], '') AS carrier_delay,
        nullif(fields[list_position(names, 'weather_delay')], '') AS weather_delay,
        nullif(fields[list_position(names, 'nas_delay')], '') AS nas_delay,
        nullif(fields[list_position(names, 'security_delay')], '') AS security_delay,
        nullif(fields[list_position(names, 'late_aircraft_delay')], '') AS late_aircraft_delay,
        file_name AS _source_file,
        {{ run_time }} AS _ingested_at
    FROM records JOIN files USING (file_id)
)
