SELECT if(is_returned, 'returned', 'kept') AS bucket, count(DISTINCT order_id) AS orders, sum(sales) / orders AS aov,
       100 * avg(discount) AS avg_discount_pct, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct,
       avg(quantity) AS avg_units_per_line
FROM flagged_lines
GROUP BY is_returned
