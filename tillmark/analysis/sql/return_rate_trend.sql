WITH dated AS (
    SELECT *, unnest(['year', 'month']) AS grain, unnest([year::TEXT, year_month]) AS period FROM flagged_lines
),
placed AS (SELECT grain, period, count(DISTINCT order_id) AS orders FROM dated GROUP BY ALL),
returned AS (
    SELECT grain, min(period) AS period, order_id, sum(sales) AS sales, sum(profit) AS profit
    FROM dated WHERE is_returned GROUP BY ALL
)
SELECT grain, period, orders, count(order_id) AS returned_orders, 100 * count(order_id) / orders AS return_rate_pct,
       sum(sales) AS revenue_on_returned_orders, sum(profit) AS profit_on_returned_orders,
       100 * sum(profit) / nullif(sum(sales), 0) AS margin_on_returned_pct
FROM placed LEFT JOIN returned USING (grain, period)
GROUP BY grain, period, orders
