SELECT product_id, product_name, sub_category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / orders AS return_rate_pct, sum(sales) AS revenue
FROM flagged_lines
GROUP BY product_id, product_name, sub_category
HAVING orders >= 200
ORDER BY return_rate_pct DESC, product_id
LIMIT 15
