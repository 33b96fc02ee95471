SELECT year, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / nullif(orders, 0) AS return_rate_pct,
       sum(sales) AS gross_revenue, coalesce(sum(sales) FILTER (is_returned), 0) AS returned_revenue,
       gross_revenue - returned_revenue AS net_revenue,
       sum(profit) AS gross_profit, coalesce(sum(profit) FILTER (is_returned), 0) AS returned_profit,
       gross_profit - returned_profit AS net_profit,
       100 * returned_revenue / nullif(gross_revenue, 0) AS pct_of_revenue_returned,
       100 * gross_profit / nullif(gross_revenue, 0) AS gross_margin_pct,
       100 * net_profit / nullif(net_revenue, 0) AS net_margin_pct
FROM flagged_lines
GROUP BY ROLLUP (year)
