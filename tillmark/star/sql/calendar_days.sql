SELECT day::DATE AS date_key, year(day)::INT AS year, quarter(day)::INT AS quarter_no,
       'Q' || quarter(day) AS quarter_name, year(day) || '-Q' || quarter(day) AS year_quarter,
       month(day)::INT AS month_no, strftime(day, '%b') AS month_name, strftime(day, '%Y-%m') AS year_month,
       datediff('month', DATE '2018-01-01', day)::INT AS month_index, dayofmonth(day)::INT AS day_of_month,
       isodow(day)::INT AS day_of_week_no, strftime(day, '%a') AS day_of_week, isodow(day) > 5 AS is_weekend,
       date_trunc('month', day)::DATE AS month_start, last_day(day) AS month_end,
       date_trunc('quarter', day)::DATE AS quarter_start, date_trunc('year', day)::DATE AS year_start,
       year(day) = 2021 AS is_latest_year
FROM range(DATE '2018-01-01', DATE '2022-01-01', INTERVAL 1 DAY) AS days(day)
