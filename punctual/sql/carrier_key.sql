year(fl_date)::INT AS flight_year, month(fl_date)::INT AS flight_month, op_carrier
