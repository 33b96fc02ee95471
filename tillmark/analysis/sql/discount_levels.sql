SELECT year, year_month, 100 * avg(discount) AS avg_discount_pct,
       100 * sum(discount_value) / nullif(sum(gross_list_value), 0) AS weighted_discount_pct,
       sum(discount_value) AS discount_dollars,
       100 * count(*) FILTER (discount = 0) / count(*) AS pct_lines_no_discount,
       100 * count(*) FILTER (discount >= 0.5) / count(*) AS pct_lines_50pct_plus,
       100 * sum(sales) FILTER (discount >= 0.5) / nullif(sum(sales), 0) AS pct_revenue_50pct_plus
FROM fact_lines
GROUP BY GROUPING SETS (year, year_month)
