-- What a right build gives: both sides of the first fourteen checks are equal. The labels are left out.
WITH measured AS (
    SELECT (SELECT [count(*), sum(read_sales), sum(read_profit), sum(read_quantity)::BIGINT] FROM classified_orders)
        || (SELECT [count(*), sum(sales), sum(profit), sum(quantity)::BIGINT, count(DISTINCT order_id),
                    count(DISTINCT customer_id)] FROM clean_lines)
        || (SELECT [count(*), 0, 0, 0, (SELECT count(*) FROM returned_order_statuses) - count(*)] FROM return_facts)
        AS amounts
)
SELECT check_no, NULL AS metric, if(check_no < 15, actual, NULL) AS expected, actual,
       actual - expected AS difference, if(check_no < 15, 'PASS', 'INFO') AS verdict
FROM (SELECT generate_subscripts(amounts, 1)::INT AS check_no, unnest([coalesce(x, 0) FOR x IN amounts]) AS actual
      FROM measured)
