SELECT order_id, product_id, count(*) AS total_rows,
       count(DISTINCT [order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city,
                       state, postal_code, region, category, sub_category, product_name, sales, quantity, discount,
                       profit]) AS distinct_row_versions,
       if(distinct_row_versions = 1, 'EXACT_DUPLICATE', 'MULTIPLE_VERSIONS') AS duplicate_type,
       count(DISTINCT [sales, quantity, discount, profit]) AS distinct_amounts
FROM staging_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING total_rows > 1
