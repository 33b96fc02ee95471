SELECT CASE WHEN orders > 10 THEN '11+ orders' WHEN orders > 5 THEN '6-10 orders' WHEN orders > 2 THEN '3-5 orders'
            WHEN orders = 2 THEN '2 orders' ELSE '1 order' END AS frequency_band,
       count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS pct_of_customers, sum(orders)::BIGINT AS orders
FROM customer_lifetimes
GROUP BY 1
