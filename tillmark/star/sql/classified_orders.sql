WITH typed AS (
    SELECT raw.*, ordered.day AS read_order_date, shipped.day AS read_ship_date,
           try_cast(regexp_extract(replace(trim(sales, ' '), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(14, 4))
               AS read_sales,
           try_cast(regexp_extract(replace(trim(profit, ' '), ',', ''), '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(14, 4))
               AS read_profit,
           try_cast(regexp_extract(trim(discount, ' '), '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(6, 4)) AS read_discount,
           try_cast(regexp_extract(trim(quantity, ' '), '^-?[0-9]+$') AS INT) AS read_quantity
    FROM staging_orders AS raw
    LEFT JOIN readable_dates AS ordered ON ordered.text = order_date
    LEFT JOIN readable_dates AS shipped ON shipped.text = ship_date
)
SELECT *,
       CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'missing_order_id'
            WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'missing_customer_id'
            WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'missing_product_id'
            WHEN coalesce(trim(order_date, ' '), '') = '' THEN 'missing_order_date'
            WHEN read_order_date IS NULL THEN 'unparseable_order_date'
            WHEN read_sales IS NULL AND trim(sales, ' ') <> '' OR read_profit IS NULL AND trim(profit, ' ') <> ''
              OR read_discount IS NULL AND trim(discount, ' ') <> ''
              OR read_quantity IS NULL AND trim(quantity, ' ') <> '' THEN 'unparseable_number'
            WHEN read_sales = 0 AND read_quantity > 0 THEN 'zero_sales_with_quantity'
            WHEN read_sales < 0 THEN 'negative_sales'
            WHEN read_quantity <= 0 THEN 'non_positive_quantity'
            WHEN read_discount NOT BETWEEN 0 AND 1 THEN 'discount_out_of_range'
            WHEN year(read_order_date) NOT BETWEEN 2018 AND 2021 THEN 'order_date_out_of_window'
       END AS reject_reason
FROM typed
