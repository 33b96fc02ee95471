WITH active AS (
    SELECT year, customer_id, count(DISTINCT order_id) AS own_orders, count(*) AS lines, sum(sales) AS spent
    FROM fact_lines GROUP BY customer_id, ROLLUP (year)
),
period AS (SELECT year, count(DISTINCT order_id) AS orders FROM fact_lines GROUP BY ROLLUP (year))
SELECT period.year, count(customer_id) AS customers, period.orders,
       period.orders / nullif(customers, 0) AS orders_per_customer,
       sum(spent) / nullif(customers, 0) AS revenue_per_customer,
       count(customer_id) FILTER (period.year IS NULL OR period.year = year(first_order)) AS new_customers,
       count(*) FILTER (own_orders > 1) AS repeat_customers,
       100 * repeat_customers / nullif(customers, 0) AS repeat_rate_pct,
       100 * sum(spent) FILTER (own_orders > 1) / nullif(sum(spent), 0) AS pct_revenue_from_repeat,
       100 * avg((lines > 1)::INT) AS wrong_repeat_rate_on_lines
FROM period
LEFT JOIN active ON period.year IS NOT DISTINCT FROM active.year
LEFT JOIN customer_lifetimes USING (customer_id)
GROUP BY period.year, period.orders
