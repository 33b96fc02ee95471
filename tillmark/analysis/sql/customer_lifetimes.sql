SELECT customer_id, customer_name_masked, segment, count(DISTINCT order_id) AS orders, sum(sales) AS revenue,
       sum(profit) AS profit, min(order_date) AS first_order, max(order_date) AS last_order
FROM fact_lines
GROUP BY ALL
