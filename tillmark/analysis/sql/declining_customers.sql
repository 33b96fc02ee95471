SELECT customer_id, customer_name_masked, segment, sum(sales) FILTER (year = 2020) AS revenue_before,
       coalesce(sum(sales) FILTER (year = 2021), 0) AS revenue_now,
       100 - 100 * revenue_now / revenue_before AS decline_pct, max(year) < 2021 AS has_stopped
FROM fact_lines
GROUP BY customer_id, customer_name_masked, segment
HAVING revenue_before > 0 AND 2 * revenue_now <= revenue_before
