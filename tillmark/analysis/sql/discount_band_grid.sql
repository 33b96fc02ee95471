SELECT sub_category, (floor(discount * 20 + 0.5) * 0.05)::DECIMAL(4, 2) AS discount_band, count(*) AS lines,
       sum(sales) AS revenue, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
FROM fact_lines
WHERE discount IS NOT NULL
GROUP BY ALL
HAVING lines >= 200
