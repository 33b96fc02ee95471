SELECT year, month_no, sum(sales) AS revenue, sum(profit) AS profit
FROM fact_lines
WHERE sub_category = 'Tables' AND region = 'West'
GROUP BY ALL
