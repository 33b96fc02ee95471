SELECT product_id, product_name, category, sub_category, order_date AS last_order
FROM clean_lines
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, product_name, category, sub_category) = 1
