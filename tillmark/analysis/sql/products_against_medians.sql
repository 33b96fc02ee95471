SELECT *, revenue >= median(revenue::DECIMAL(38, 5)) OVER () AS high_revenue,
       margin_pct >= median(margin_pct) OVER () AS high_margin
FROM product_totals
WHERE lines >= 50 AND margin_pct IS NOT NULL
