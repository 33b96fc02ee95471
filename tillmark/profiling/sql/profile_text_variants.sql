WITH spelling(source_column, value) AS (
    SELECT 'orders.category', category FROM staging_orders
    UNION SELECT 'orders.region', region FROM staging_orders
    UNION SELECT 'targets.region', region FROM staging_targets
)
SELECT source_column, lower(trim(value, ' ')) AS normalized_value, count(*) AS raw_variations,
       array_to_string(list_sort(list('''' || replace(value, '''', '''''') || '''')), ', ') AS raw_values
FROM spelling
GROUP BY ALL
HAVING raw_variations > 1
