WITH member AS (
    SELECT *, year(first_order)::TEXT AS cohort FROM customer_lifetimes
    UNION ALL
    SELECT * FROM customer_lifetimes
    JOIN unnest(['2019-10..2020-03', '2020-04..2020-09', '2020-10..2021-03']) AS windows(cohort)
      ON strftime(first_order, '%Y-%m') BETWEEN cohort[:7] AND cohort[-7:]
)
SELECT cohort, count(*) AS customers, avg(orders) AS avg_lifetime_orders, avg(revenue) AS avg_lifetime_revenue,
       100 * avg((orders > 1)::INT) AS pct_who_reordered,
       avg(orders / greatest((DATE '2021-12-31' - first_order) / 30.44, 1)) AS orders_per_month_exposed
FROM member
GROUP BY cohort
