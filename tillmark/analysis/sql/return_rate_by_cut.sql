SELECT CASE WHEN grouping(region) = 0 THEN 'region' WHEN grouping(sub_category) = 0 THEN 'sub_category'
            ELSE 'category' END AS cut,
       category, sub_category, region, count(DISTINCT order_id) AS orders_touching,
       count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / orders_touching AS return_rate_pct, count(*) AS lines,
       count(*) FILTER (is_returned) AS returned_lines, sum(sales) FILTER (is_returned) AS revenue_on_returned_orders,
       100 * revenue_on_returned_orders / nullif(sum(sales), 0) AS pct_revenue_returned
FROM flagged_lines
GROUP BY GROUPING SETS (category, (category, sub_category), region)
