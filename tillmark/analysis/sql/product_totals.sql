SELECT product_id, product_name, sub_category, count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit,
       -- Whole numbers, so that equal margins are equal doubles.
       (sum(profit) * 1000000)::HUGEINT / nullif((sum(sales) * 10000)::HUGEINT, 0) AS margin_pct,
       100 * avg(discount) AS avg_discount_pct
FROM fact_lines
GROUP BY ALL
