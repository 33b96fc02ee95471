SELECT *, order_id IN (SELECT order_id FROM returned_order_statuses) AS is_returned
FROM fact_lines
