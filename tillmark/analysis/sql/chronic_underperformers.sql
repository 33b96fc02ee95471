WITH company AS (SELECT year_month, sum(sales) AS all_revenue, sum(profit) AS all_profit FROM fact_lines GROUP BY ALL),
own AS (SELECT category, sub_category, year_month, sum(sales) AS revenue, sum(profit) AS profit
        FROM fact_lines GROUP BY ALL)
SELECT category, sub_category, count(*) AS months_observed,
       count(*) FILTER (revenue > 0 AND profit * all_revenue < all_profit * revenue) AS months_below_company,
       100 * months_below_company / months_observed AS pct_months_below,
       count(*) FILTER (revenue > 0 AND profit < 0) AS months_negative,
       100 * avg(profit / nullif(revenue, 0)) AS avg_monthly_margin_pct,
       if(4 * months_below_company >= 3 * months_observed, 'CHRONIC', '') AS verdict
FROM own JOIN company USING (year_month)
GROUP BY category, sub_category
