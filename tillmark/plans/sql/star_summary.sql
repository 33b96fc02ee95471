SELECT year_month, region, category, segment, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(sales) AS revenue, sum(profit) AS profit,
       count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       coalesce(sum(sales) FILTER (is_returned), 0) AS returned_revenue
FROM flagged_lines
GROUP BY ALL
