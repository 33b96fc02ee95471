SELECT year, count(*) AS orders, avg(value) AS aov_mean, median(value::DOUBLE) AS aov_median,
       avg(lines) AS avg_lines_per_order, avg(profit) AS avg_order_profit,
       100 * avg(value) / nullif(lag(avg(value)) OVER (ORDER BY year), 0) - 100 AS aov_yoy_pct
FROM (SELECT year, sum(sales) AS value, sum(profit) AS profit, count(*) AS lines
      FROM fact_lines GROUP BY year, order_id)
GROUP BY year
