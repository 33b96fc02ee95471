WITH company AS (SELECT year, sum(sales) AS revenue, sum(profit) AS profit FROM fact_lines GROUP BY ROLLUP (year)),
cell AS (
    SELECT year, if(grouping(sub_category) = 1, 'category', 'sub_category') AS level, category, sub_category,
           count(DISTINCT product_id) AS products, sum(sales) AS revenue, sum(profit) AS profit,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct, 100 * avg(discount) AS avg_discount_pct,
           100 * sum(discount_value) / nullif(sum(gross_list_value), 0) AS weighted_discount_pct,
           100 * count(DISTINCT order_id) FILTER (is_returned) / count(DISTINCT order_id) AS return_rate_pct
    FROM flagged_lines GROUP BY category, CUBE (year, sub_category)
)
SELECT cell.*, 100 * cell.revenue / nullif(company.revenue, 0) AS pct_of_revenue,
       100 * cell.profit / nullif(company.profit, 0) AS pct_of_profit,
       margin_pct - 100 * company.profit / nullif(company.revenue, 0) AS margin_vs_company_pp
FROM cell JOIN company ON cell.year IS NOT DISTINCT FROM company.year
