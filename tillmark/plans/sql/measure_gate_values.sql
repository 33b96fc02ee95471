WITH line AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY customer_id) > 1 AS repeats,
           count(*) OVER (PARTITION BY customer_id) > 1 AS has_lines
    FROM flagged_lines
)
SELECT sum(sales) AS revenue, sum(profit) AS profit, sum(quantity)::BIGINT AS units, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(discount_value) AS discount_value, sum(gross_list_value) AS gross_list_value,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct, revenue / nullif(orders, 0) AS aov,
       100 * sum(discount_value) / nullif(sum(gross_list_value), 0) AS weighted_discount_pct,
       sum(sales) FILTER (year = 2021) AS revenue_2021, sum(profit) FILTER (year = 2021) AS profit_2021,
       sum(sales) FILTER (region = 'West') AS revenue_west,
       sum(sales) FILTER (year = 2021 AND category = 'Technology') AS revenue_technology_2021,
       100 * sum(profit) FILTER (year = 2021 AND sub_category = 'Tables')
           / nullif(sum(sales) FILTER (year = 2021 AND sub_category = 'Tables'), 0) AS margin_pct_tables_2021,
       sum(profit) FILTER (year = 2021 AND discount >= 0.5) AS profit_deep_2021,
       (SELECT sum(revenue_target) FROM target_facts WHERE year = 2021) AS revenue_target_2021,
       count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
       100 * returned_orders / nullif(orders, 0) AS return_rate_pct,
       coalesce(sum(sales) FILTER (is_returned), 0) AS returned_revenue, revenue - returned_revenue AS net_revenue,
       sum(profit) - coalesce(sum(profit) FILTER (is_returned), 0) AS net_profit,
       count(DISTINCT customer_id) FILTER (repeats) AS repeat_customers,
       100 * repeat_customers / nullif(customers, 0) AS repeat_rate_pct, avg(sales) AS wrong_aov,
       100 * avg(is_returned::INT) AS wrong_return_rate_pct,
       100 * count(DISTINCT customer_id) FILTER (has_lines) / nullif(customers, 0) AS wrong_repeat_rate_pct,
       0 * revenue AS region_gap, 0 * revenue AS category_gap, 0 * revenue AS net_gap
FROM line
