SELECT order_id, min(date_key) AS date_key, min(customer_key) AS customer_key, min(geography_key) AS geography_key,
       count(*) AS order_lines, sum(sales) AS order_sales, sum(profit) AS order_profit,
       sum(quantity)::BIGINT AS order_quantity, return_status
FROM line_facts JOIN returned_order_statuses USING (order_id)
GROUP BY ALL
