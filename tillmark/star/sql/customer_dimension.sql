SELECT row_number() OVER (ORDER BY customer_id)::INT AS customer_key, *,
       array_to_string([word[:1] || '.' FOR word IN string_split(nullif(customer_name, ''), ' ')], ' ')
           || ' (' || customer_id || ')' AS customer_name_masked
FROM (SELECT customer_id, min(customer_name) AS customer_name, min(segment) AS segment FROM clean_lines GROUP BY 1)
