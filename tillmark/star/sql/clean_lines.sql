WITH kept AS (
    SELECT *, (read_sales::DECIMAL(28, 4) * 10000)::HUGEINT AS paid, ((1 - read_discount) * 10000)::HUGEINT AS share
    FROM classified_orders
    WHERE reject_reason IS NULL
)
SELECT row_id AS src_row_id, order_id, read_order_date AS order_date,
       if(read_ship_date >= read_order_date, read_ship_date, NULL) AS ship_date,
       read_ship_date < read_order_date AS ship_date_invalid, trim(ship_mode, ' ') AS ship_mode,
       trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment,
       trim(country_region, ' ') AS country, trim(city, ' ') AS city, trim(state, ' ') AS state,
       if(trim(postal_code, ' ') <> '', lpad(trim(postal_code, ' '), 5, '0'), 'UNKNOWN') AS postal_code,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(region, ' '), ' ')], ' ')
           AS region,
       trim(product_id, ' ') AS product_id, trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
       trim(product_name, ' ') AS product_name, read_sales AS sales, read_quantity AS quantity,
       read_discount AS discount, read_profit AS profit,
       -- Whole-number division, because dividing decimals would give a double.
       (((20000 * paid + share) // nullif(2 * share, 0))::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS gross_list_value,
       (gross_list_value - read_sales)::DECIMAL(18, 4) AS discount_value,
       read_profit < 0 AS is_loss_making
FROM kept
