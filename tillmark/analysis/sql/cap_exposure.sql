SELECT cap::DECIMAL(4, 2) AS cap, count(order_id) AS lines_above_cap, count(DISTINCT order_id) AS orders_touched,
       100 * orders_touched / nullif((SELECT count(DISTINCT order_id) FROM fact_lines), 0) AS pct_of_orders,
       sum(sales) AS revenue_above_cap,
       100 * sum(sales) / nullif((SELECT sum(sales) FROM fact_lines), 0) AS pct_of_revenue,
       sum(profit) AS profit_above_cap
FROM unnest([0.15, 0.20, 0.25, 0.30, 0.40, 0.50]) AS caps(cap) LEFT JOIN fact_lines ON discount > cap
GROUP BY caps.cap
