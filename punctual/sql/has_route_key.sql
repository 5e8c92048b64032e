fl_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
