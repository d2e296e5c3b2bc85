SELECT * FROM planned_ranges WHERE start_date <= end_date
