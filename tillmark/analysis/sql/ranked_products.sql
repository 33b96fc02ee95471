SELECT *, row_number() OVER best_first AS product_rank, sum(revenue) OVER best_first AS running,
       sum(revenue) OVER () AS all_revenue
FROM product_totals
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
