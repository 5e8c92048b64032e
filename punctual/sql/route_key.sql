year(fl_date)::INT AS flight_year, origin, dest
