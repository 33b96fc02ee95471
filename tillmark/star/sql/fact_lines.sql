SELECT line.* EXCLUDE (customer_name, segment, product_name, category, sub_category),
       customer.* EXCLUDE (customer_id), product.* EXCLUDE (product_id),
       year(order_date)::INT AS year, month(order_date)::INT AS month_no, strftime(order_date, '%Y-%m') AS year_month
FROM clean_lines AS line
JOIN customer_dimension AS customer USING (customer_id)
JOIN product_dimension AS product USING (product_id)
