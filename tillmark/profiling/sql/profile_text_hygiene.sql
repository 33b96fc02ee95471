SELECT column_name, count(DISTINCT value) AS raw_distinct_values,
       count(DISTINCT lower(trim(value, ' '))) AS normalized_distinct_values,
       raw_distinct_values - normalized_distinct_values AS phantom_distinct_values,
       count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded_rows,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_rows
FROM unnest(['order_id', 'customer_id', 'product_id', 'ship_mode', 'customer_name', 'segment', 'country_region',
             'city', 'state', 'region', 'category', 'sub_category', 'product_name']) AS labels(column_name)
LEFT JOIN raw_order_values USING (column_name)
GROUP BY column_name
