WITH ranked AS (
    SELECT 'revenue' AS ranked_by, row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS position, *
    FROM product_totals WHERE revenue IS NOT NULL
    UNION ALL
    SELECT 'profit', row_number() OVER (ORDER BY profit DESC, product_id)::INT, *
    FROM product_totals WHERE profit IS NOT NULL
    UNION ALL
    SELECT 'margin', row_number() OVER (ORDER BY margin_pct DESC, product_id)::INT, *
    FROM product_totals WHERE margin_pct IS NOT NULL AND lines >= 50
)
SELECT * EXCLUDE (lines, avg_discount_pct) FROM ranked WHERE position <= 15
