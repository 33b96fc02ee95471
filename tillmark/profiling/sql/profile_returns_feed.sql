SELECT 'repeated_order' AS finding, order_id AS value, count(*) AS occurrences
FROM staging_returns GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'orphan_order', order_id, count(*)
FROM staging_returns ANTI JOIN staging_orders USING (order_id) WHERE order_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'status', return_status, count(*) FROM staging_returns GROUP BY ALL
