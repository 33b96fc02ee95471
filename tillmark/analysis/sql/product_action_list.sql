SELECT * EXCLUDE (lines, high_revenue, high_margin)
FROM products_against_medians
WHERE high_revenue AND NOT high_margin
ORDER BY margin_pct, product_id
LIMIT 20
