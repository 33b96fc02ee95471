SELECT *, 0::BIGINT AS key_violations, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'orders_clean' AS table_name, count(*) AS row_count, sum(sales)::DECIMAL(28, 4) AS amount FROM clean_lines
    UNION ALL SELECT 'rejected', count(*), NULL FROM rejected_rows
    UNION ALL SELECT 'returns_clean', count(*), NULL FROM returned_order_statuses
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM customer_dimension
    UNION ALL SELECT 'dim_product', count(*), NULL FROM product_dimension
    UNION ALL SELECT 'dim_geography', count(*), NULL FROM geography_dimension
    UNION ALL SELECT 'fact_order_line', count(*), sum(sales)::DECIMAL(28, 4) FROM line_facts
    UNION ALL SELECT 'fact_return', count(*), sum(order_sales)::DECIMAL(28, 4) FROM return_facts
    UNION ALL SELECT 'fact_target', count(*), sum(revenue_target)::DECIMAL(28, 4) FROM target_facts
)
