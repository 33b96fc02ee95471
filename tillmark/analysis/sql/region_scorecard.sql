WITH cell AS (
    SELECT region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, sum(sales) AS revenue,
           sum(profit) AS profit, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct,
           100 * avg(discount) AS avg_discount_pct
    FROM fact_lines GROUP BY region
),
comparable AS (FROM cell WHERE region IS NOT NULL AND margin_pct IS NOT NULL)
SELECT *, revenue / orders AS aov, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_revenue,
       100 * profit / nullif(sum(profit) OVER (), 0) AS pct_of_profit,
       100 * customers / sum(customers) OVER () AS pct_of_customers,
       100 * orders / sum(orders) OVER () AS pct_of_orders,
       revenue / customers AS revenue_per_customer, orders / customers AS orders_per_customer,
       pct_of_revenue - pct_of_profit AS revenue_minus_profit_share_pp,
       coalesce(revenue >= (SELECT median(revenue::DECIMAL(38, 5)) FROM comparable)
                AND margin_pct < (SELECT median(margin_pct) FROM comparable), false) AS high_sales_low_margin
FROM cell
