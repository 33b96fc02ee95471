WITH expected AS (
    SELECT customer_id, strftime(first_order, '%Y-%m') AS cohort, months_since,
           strftime(first_order + to_months(months_since), '%Y-%m') AS year_month
    FROM (SELECT *, unnest(range(13))::INT AS months_since FROM customer_lifetimes)
)
SELECT cohort, months_since, count(*) AS cohort_size, count(bought) AS active,
       100 * count(bought) / count(*) AS retention_pct, year_month <= '2021-12' AS observable
FROM expected
LEFT JOIN (SELECT DISTINCT customer_id, year_month, true AS bought FROM fact_lines) USING (customer_id, year_month)
GROUP BY ALL
