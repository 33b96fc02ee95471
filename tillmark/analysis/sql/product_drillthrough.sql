SELECT product_name, panel, member, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(sales) AS revenue,
       sum(profit) AS profit, 100 * sum(profit) / nullif(revenue, 0) AS margin_pct,
       count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / orders AS return_rate_pct
FROM (SELECT *, unnest(['total', 'month', 'band']) AS panel,
             unnest(['all', year_month, (floor(discount * 20) * 0.05)::DECIMAL(4, 2)::TEXT]) AS member
      FROM flagged_lines)
WHERE member IS NOT NULL
GROUP BY product_name, panel, member
