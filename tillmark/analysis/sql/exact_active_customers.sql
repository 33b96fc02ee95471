SELECT region, category, strftime(order_date + to_months(age), '%Y-%m') AS year_month,
       count(*) FILTER (age = 0) AS lines, count(DISTINCT order_id) FILTER (age = 0) AS orders,
       count(DISTINCT customer_id) FILTER (age = 0) AS customers, count(DISTINCT customer_id) AS customers_12m
FROM (SELECT *, unnest(range(12))::INT AS age FROM fact_lines)
GROUP BY 1, 2, 3
HAVING lines > 0
