SELECT column_name, coalesce(date_format, if(trim(value, ' ') <> '', 'unreadable', 'blank')) AS date_format,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values, min(day) AS min_date, max(day) AS max_date,
       count(*) FILTER (year(day) NOT BETWEEN 2018 AND 2021) AS outside_window_rows
FROM raw_order_values LEFT JOIN readable_dates ON value = text
WHERE column_name IN ('order_date', 'ship_date')
GROUP BY 1, 2
