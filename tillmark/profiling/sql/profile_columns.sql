SELECT column_name, count(seen.column_name) AS total_rows, total_rows - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value
FROM (DESCRIBE staging_orders) LEFT JOIN raw_order_values AS seen USING (column_name)
WHERE column_name NOT IN ('load_id', 'loaded_at')
GROUP BY column_name
