WITH member AS (
    SELECT year, sales, profit, unnest(['sub_category', 'month', 'region']) AS cut,
           unnest([category, NULL, NULL]) AS category,
           unnest([sub_category, strftime(order_date, '%m'), region]) AS member
    FROM fact_lines WHERE year IN (2020, 2021)
),
change AS (
    SELECT cut, category, member, sum(sales) FILTER (year = 2021) - sum(sales) FILTER (year = 2020) AS revenue_change,
           sum(profit) FILTER (year = 2021) - sum(profit) FILTER (year = 2020) AS profit_change,
           100 * sum(profit) FILTER (year = 2020) / nullif(sum(sales) FILTER (year = 2020), 0) AS margin_2020_pct,
           100 * sum(profit) FILTER (year = 2021) / nullif(sum(sales) FILTER (year = 2021), 0) AS margin_2021_pct
    FROM member GROUP BY ALL
)
SELECT *, 100 * profit_change / nullif(sum(profit_change) OVER (PARTITION BY cut), 0) AS pct_of_total_profit_change,
       margin_2021_pct - margin_2020_pct AS margin_change_pp
FROM change
