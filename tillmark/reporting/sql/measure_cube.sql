WITH level AS (
    SELECT mask, mask & 1 > 0 AS by_year, mask & 2 > 0 AS by_region, mask & 4 > 0 AS by_category,
           mask & 8 > 0 AS by_segment
    FROM range(16) AS masks(mask)
),
line AS (
    SELECT mask, year AS own_year, * EXCLUDE (mask) REPLACE (
               if(by_year, year, NULL) AS year, if(by_region, region, NULL) AS region,
               if(by_category, category, NULL) AS category, if(by_segment, segment, NULL) AS segment),
           concat_ws(',', if(mask = 0, 'total', NULL), if(by_year, 'year', NULL), if(by_region, 'region', NULL),
                     if(by_category, 'category', NULL), if(by_segment, 'segment', NULL)) AS grouped_by
    FROM flagged_lines JOIN level ON true
),
marked AS (
    SELECT *, own_year = min(own_year) OVER (PARTITION BY mask, customer_id, region, category, segment) AS is_new,
           dense_rank() OVER (PARTITION BY mask, customer_id, year, region, category, segment ORDER BY order_id) > 1
               AS repeats
    FROM line
)
SELECT grouped_by, year, region, category, segment, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units, sum(sales) AS revenue,
       sum(profit) AS profit, sum(discount_value) AS discount_value, sum(gross_list_value) AS gross_list_value,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct, revenue / orders AS aov,
       lines / orders AS avg_lines_per_order, sum(profit) / orders AS avg_order_profit,
       revenue / customers AS revenue_per_customer, orders / customers AS orders_per_customer,
       100 * sum(discount_value) / nullif(sum(gross_list_value), 0) AS weighted_discount_pct,
       100 * avg(discount) AS avg_discount_pct, count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / orders AS return_rate_pct,
       revenue - coalesce(sum(sales) FILTER (is_returned), 0) AS net_revenue,
       sum(profit) - coalesce(sum(profit) FILTER (is_returned), 0) AS net_profit,
       100 * net_profit / nullif(net_revenue, 0) AS net_margin_pct,
       count(DISTINCT customer_id) FILTER (repeats) AS repeat_customers,
       100 * repeat_customers / customers AS repeat_rate_pct,
       count(DISTINCT customer_id) FILTER (is_new) AS new_customers
FROM marked
GROUP BY grouped_by, year, region, category, segment
