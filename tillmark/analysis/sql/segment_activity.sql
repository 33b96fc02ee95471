WITH cell AS (
    SELECT segment, year, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
           sum(sales) AS revenue, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
    FROM fact_lines GROUP BY segment, ROLLUP (year)
)
SELECT *, revenue / customers AS revenue_per_customer, orders / customers AS orders_per_customer,
       100 * customers / lag(customers) OVER time - 100 AS customer_growth_pct,
       100 * orders / lag(orders) OVER time - 100 AS order_growth_pct
FROM cell
WINDOW time AS (PARTITION BY segment, year IS NULL ORDER BY year)
