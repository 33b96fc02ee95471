SELECT year, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct, revenue / nullif(orders, 0) AS aov,
       100 * avg(discount) AS avg_discount_pct, avg(sales) AS avg_line_value
FROM fact_lines
GROUP BY ROLLUP (year)
