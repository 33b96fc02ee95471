SELECT count(DISTINCT order_id) FILTER (is_returned) AS returned_orders, count(DISTINCT order_id) AS total_orders,
       100 * returned_orders / nullif(total_orders, 0) AS return_rate_pct_correct,
       count(*) FILTER (is_returned) AS lines_of_returned_orders,
       100 * avg(is_returned::INT) AS return_rate_pct_if_measured_on_lines,
       lines_of_returned_orders / nullif(returned_orders, 0) AS inflation_factor
FROM flagged_lines
