WITH totals AS (
    SELECT grain, period, sum(sales) AS revenue, sum(profit) AS profit,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
    FROM (SELECT *, unnest(['year', 'quarter']) AS grain,
                 unnest([year::TEXT, year || '-Q' || quarter(order_date)]) AS period
          FROM fact_lines)
    GROUP BY ALL
)
SELECT *, 100 * (revenue - lag(revenue) OVER time) / nullif(lag(revenue) OVER time, 0) AS revenue_growth_pct,
       100 * (profit - lag(profit) OVER time) / nullif(lag(profit) OVER time, 0) AS profit_growth_pct,
       margin_pct - lag(margin_pct) OVER time AS margin_change_pp
FROM totals
WINDOW time AS (PARTITION BY grain ORDER BY period)
