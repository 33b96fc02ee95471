WITH keyed(feed, grain, key) AS (
    SELECT 'orders', 'row_id', if(row_id IS NULL, NULL, [row_id]) FROM staging_orders
    UNION ALL SELECT 'orders', 'order_id,product_id', [order_id, product_id] FROM staging_orders
    UNION ALL SELECT 'returns', 'order_id', if(order_id IS NULL, NULL, [order_id]) FROM staging_returns
    UNION ALL SELECT 'targets', 'region', if(region IS NULL, NULL, [region]) FROM staging_targets
    UNION ALL SELECT 'targets', 'year', if(year IS NULL, NULL, [year]) FROM staging_targets
    UNION ALL SELECT 'targets', 'region,year', [region, year] FROM staging_targets
)
SELECT feed, grain, coalesce(sum(n), 0)::BIGINT AS total_rows, count(key) AS distinct_keys,
       total_rows - distinct_keys AS excess_rows, count(key) FILTER (n > 1) AS repeated_keys
FROM (VALUES ('orders', 'row_id'), ('orders', 'order_id,product_id'), ('returns', 'order_id'),
             ('targets', 'region'), ('targets', 'year'), ('targets', 'region,year')) AS grains(feed, grain)
LEFT JOIN (SELECT *, count(*) AS n FROM keyed GROUP BY ALL) USING (feed, grain)
GROUP BY feed, grain
