SELECT * EXCLUDE (year_month) FROM discount_levels WHERE year IS NOT NULL
