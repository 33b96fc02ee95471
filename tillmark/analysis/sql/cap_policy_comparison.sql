WITH line AS (
    SELECT *, unnest(['flat 30% cap', 'per sub-category cap']) AS policy, unnest([0.30, breakeven_cap]) AS cap
    FROM fact_lines LEFT JOIN subcategory_breakeven USING (sub_category)
    WHERE year = 2021
),
marked AS (SELECT *, bool_or(discount > cap) OVER (PARTITION BY policy, order_id) AS touched FROM line)
SELECT policy, count(*) FILTER (discount > cap) AS lines_repriced,
       count(DISTINCT order_id) FILTER (touched) AS orders_touched,
       100 * orders_touched / nullif(count(DISTINCT order_id), 0) AS pct_of_orders,
       coalesce(sum(gross_list_value::DECIMAL(28, 4) * (1 - cap) - sales) FILTER (discount > cap), 0)
           AS upper_bound_gain,
       coalesce(-sum(profit) FILTER (touched), 0) AS lower_bound_gain,
       -100 * lower_bound_gain / nullif(upper_bound_gain - lower_bound_gain, 0) AS breakeven_survival_rate_pct
FROM unnest(['flat 30% cap', 'per sub-category cap']) AS policies(policy) LEFT JOIN marked USING (policy)
GROUP BY policy
