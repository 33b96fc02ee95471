SELECT product_rank, 100 * running / nullif(all_revenue, 0) AS cumulative_pct_of_revenue
FROM ranked_products
WHERE product_rank = 1 OR product_rank % 100 = 0
