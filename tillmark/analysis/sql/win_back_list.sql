SELECT customer_id, customer_name_masked, segment, frequency AS orders, monetary AS lifetime_revenue,
       profit AS lifetime_profit, recency_days AS days_since_last_order, last_order
FROM customer_rfm JOIN customer_dimension USING (customer_id)
WHERE r_score >= 4 AND m_score <= 2
ORDER BY monetary DESC, customer_id
LIMIT 20
