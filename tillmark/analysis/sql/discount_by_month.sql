SELECT * EXCLUDE (year) FROM discount_levels WHERE year_month IS NOT NULL
