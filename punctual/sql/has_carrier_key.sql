fl_date IS NOT NULL AND op_carrier IS NOT NULL
