SELECT row_number() OVER (ORDER BY product_id)::INT AS product_key, product_id, min(product_name) AS product_name,
       min(category) AS category, min(sub_category) AS sub_category
FROM clean_lines
GROUP BY product_id
