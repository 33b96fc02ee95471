WITH counts AS (
    SELECT count(*) FILTER (coalesce(trim(postal_code, ' '), '') = '') AS blank_postal_code,
           count(*) FILTER (read_ship_date < read_order_date) AS ship_before_order,
           count(*) FILTER (read_quantity < 0) AS negative_quantity,
           count(*) FILTER (read_discount NOT BETWEEN 0 AND 1) AS discount_out_of_range,
           count(*) FILTER (read_sales = 0 AND read_quantity > 0) AS zero_sales_with_quantity,
           count(*) FILTER (year(read_order_date) NOT BETWEEN 2018 AND 2021) AS order_date_out_of_window,
           count(*) FILTER (NOT regexp_full_match(sales, '-?[0-9]+\.?[0-9]*')) AS sales_not_numeric,
           count(*) FILTER (NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS date_not_iso,
           count(*) FILTER (region <> array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(region, ' '), ' ')], ' '
           )) AS region_needs_fix,
           count(*) FILTER (category <> trim(category, ' ')) AS category_needs_trim,
           count(*) FILTER (ship_mode <> trim(ship_mode, ' ')) AS ship_mode_needs_trim,
           (SELECT count(*) FROM (SELECT 1 FROM staging_orders GROUP BY row_id HAVING count(*) > 1))
               AS duplicate_row_id,
           (SELECT count(*)
            FROM (SELECT 1 FROM staging_orders GROUP BY product_id HAVING count(DISTINCT product_name) > 1))
               AS product_id_many_names,
           (SELECT count(*)
            FROM (SELECT 1 FROM staging_orders GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1))
               AS customer_id_many_names
    FROM classified_orders
)
SELECT * FROM counts UNPIVOT (defect_count FOR check_name IN (COLUMNS(*))) WHERE defect_count > 0
