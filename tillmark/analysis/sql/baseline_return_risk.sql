WITH part AS (
    SELECT order_id, sub_category, is_returned, sum(sales) AS sales,
           min(min(order_date)) OVER (PARTITION BY order_id) AS order_date
    FROM flagged_lines GROUP BY 1, 2, 3
),
rated AS (
    SELECT *, avg(is_returned::INT) FILTER (year(order_date) < 2021) OVER (PARTITION BY sub_category) AS rate FROM part
)
SELECT order_id, order_date, sum(sales) AS order_sales, is_returned, coalesce(max(rate), 0) AS baseline
FROM rated
WHERE year(order_date) = 2021
GROUP BY ALL
