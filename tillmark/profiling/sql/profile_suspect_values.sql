WITH raw AS (
    SELECT 'orders' AS feed, * FROM raw_order_values
    UNION ALL
    SELECT 'targets', column_name, value
    FROM staging_targets UNPIVOT (value FOR column_name IN (year, revenue_target, units))
),
digits AS (
    SELECT *, ltrim(split_part(value, '.', 1), '-0') AS whole, rtrim(split_part(value, '.', 2), '0') AS fraction,
           starts_with(value, '-') AND whole || fraction <> '' AS negative
    FROM raw
    WHERE trim(value, ' ') <> ''
)
SELECT feed, column_name, value,
       CASE WHEN column_name IN ('sales', 'discount', 'profit', 'revenue_target')
                 AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
              OR column_name IN ('quantity', 'units') AND NOT regexp_full_match(value, '-?[0-9]+')
              OR column_name = 'postal_code' AND NOT regexp_full_match(value, '[0-9]{5}')
              OR column_name = 'year' AND NOT regexp_full_match(value, '[0-9]{4}') THEN 'bad_shape'
            WHEN column_name IN ('sales', 'quantity', 'discount') AND negative
              OR column_name = 'quantity' AND whole = ''
              OR column_name = 'discount' AND whole <> '' AND whole || fraction <> '1' THEN 'out_of_range'
            WHEN column_name IN ('customer_name', 'product_name')
             AND lower(trim(value, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') THEN 'placeholder'
       END AS issue,
       count(*) AS occurrences
FROM digits
WHERE issue IS NOT NULL
GROUP BY ALL
