WITH line AS (
    SELECT * EXCLUDE (year, region), unnest(['total', 'year', 'region', 'year_region']) AS level,
           unnest([NULL, year, NULL, year]) AS year, unnest([NULL, NULL, region, region]) AS region
    FROM flagged_lines
),
marked AS (SELECT *, bool_or(discount > 0.3) OVER (PARTITION BY level, year, region, order_id) AS touched FROM line)
SELECT level, year, region, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct,
       100 * sum(discount_value) / nullif(sum(gross_list_value), 0) AS weighted_discount_pct,
       100 * count(DISTINCT order_id) FILTER (is_returned) / count(DISTINCT order_id) AS return_rate_pct,
       sum(sales) FILTER (discount >= 0.3) AS revenue_at_30_plus,
       sum(profit) FILTER (discount >= 0.3) AS profit_at_30_plus,
       sum(profit) FILTER (discount >= 0.5) AS profit_at_50_plus,
       100 * revenue_at_30_plus / nullif(revenue, 0) AS pct_revenue_deep,
       coalesce(sum(gross_list_value::DECIMAL(28, 4) * 0.70 - sales) FILTER (discount > 0.3), 0) AS recovery_upper,
       coalesce(-sum(profit) FILTER (touched), 0) AS recovery_lower,
       0.75 * recovery_upper::DOUBLE + 0.25 * recovery_lower AS recovery_at_survival,
       -100 * recovery_lower / nullif(recovery_upper - recovery_lower, 0) AS breakeven_survival_rate_pct,
       'Data through 31 Dec 2021' AS data_through
FROM marked
GROUP BY level, year, region
