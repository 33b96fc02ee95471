WITH cell AS (
    SELECT region, year, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           sum(sales) AS revenue, sum(profit) AS profit, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
    FROM fact_lines GROUP BY ALL
)
SELECT *, 100 * revenue / nullif(lag(revenue) OVER time, 0) - 100 AS revenue_growth_pct,
       100 * orders / lag(orders) OVER time - 100 AS order_growth_pct,
       100 * customers / lag(customers) OVER time - 100 AS customer_growth_pct,
       margin_pct - lag(margin_pct) OVER time AS margin_change_pp
FROM cell
WINDOW time AS (PARTITION BY region ORDER BY year)
