SELECT ['year', 'sub_category', 'total'][grouping(year, sub_category)] AS level, year, sub_category, count(*) AS lines,
       count(DISTINCT order_id) AS orders_affected, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct,
       if(grouping(year) = 1, sum(profit) / 4, NULL) AS profit_per_year_avg, sum(discount_value) AS discount_given_away
FROM fact_lines
WHERE discount >= 0.5
GROUP BY GROUPING SETS ((), year, sub_category)
