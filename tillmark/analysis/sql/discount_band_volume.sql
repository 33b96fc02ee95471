SELECT discount_band, year, count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct
FROM (SELECT *, (discount - discount % 0.05)::DECIMAL(4, 2) AS discount_band FROM fact_lines WHERE discount IS NOT NULL)
GROUP BY discount_band, ROLLUP (year)
