WITH seen(key_column, attribute, key_value, value) AS (
    SELECT 'customer_id', 'customer_name', customer_id, customer_name FROM staging_orders
    UNION SELECT 'customer_id', 'segment', customer_id, segment FROM staging_orders
    UNION SELECT 'product_id', 'product_name', product_id, product_name FROM staging_orders
    UNION SELECT 'product_id', 'category', product_id, category FROM staging_orders
    UNION SELECT 'product_id', 'sub_category', product_id, sub_category FROM staging_orders
    UNION SELECT 'order_id', 'customer_id', order_id, customer_id FROM staging_orders
    UNION SELECT 'order_id', 'order_date', order_id, order_date FROM staging_orders
)
SELECT key_column, attribute, key_value, count(value) AS distinct_values,
       string_agg(value, ' | ' ORDER BY value) AS attribute_values
FROM seen
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
