{{ has_route_key }} AND op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
