SELECT * EXCLUDE (first_order), 100 * profit / nullif(revenue, 0) AS margin_pct
FROM customer_lifetimes
ORDER BY revenue DESC, customer_id
LIMIT 20
