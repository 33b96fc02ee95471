WITH cell AS (
    SELECT if(grouping(sub_category) = 1, 'category', 'sub_category') AS level, category, sub_category, year,
           sum(sales) AS revenue, sum(profit) AS profit, 100 * sum(profit) / nullif(sum(sales), 0) AS margin
    FROM fact_lines GROUP BY category, year, ROLLUP (sub_category)
)
SELECT level, category, sub_category,
       max(revenue) FILTER (year = 2018) AS revenue_2018, max(revenue) FILTER (year = 2021) AS revenue_2021,
       max(margin) FILTER (year = 2018) AS margin_2018_pct, max(margin) FILTER (year = 2019) AS margin_2019_pct,
       max(margin) FILTER (year = 2020) AS margin_2020_pct, max(margin) FILTER (year = 2021) AS margin_2021_pct,
       margin_2021_pct - margin_2018_pct AS margin_change_pp,
       max(profit) FILTER (year = 2021) - max(profit) FILTER (year = 2020) AS profit_change_2020_21
FROM cell
GROUP BY level, category, sub_category
