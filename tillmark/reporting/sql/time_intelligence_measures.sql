WITH aged AS (
    SELECT region, sub_category, month.year_month, order_date, sales, profit, month.year = line.year AS same_year,
           datediff('month', order_date, month_start) AS age
    FROM fact_lines AS line JOIN (SELECT DISTINCT year, year_month, month_start FROM calendar_days) AS month ON true
),
cell AS (
    SELECT region, sub_category, year_month, sum(sales) FILTER (age = 0) AS revenue,
           sum(profit) FILTER (age = 0) AS profit, sum(sales) FILTER (age = 12) AS revenue_ly,
           sum(profit) FILTER (age = 12) AS profit_ly, sum(sales) FILTER (age >= 0 AND same_year) AS revenue_ytd,
           sum(sales) FILTER (age BETWEEN 0 AND 11) AS revenue_rolling_12m,
           sum(sales) FILTER (age BETWEEN 0 AND 2)
               / count(DISTINCT order_date) FILTER (age BETWEEN 0 AND 2 AND sales IS NOT NULL) AS daily_revenue_avg_3m
    FROM aged GROUP BY ALL
)
SELECT *, 100 * profit / nullif(revenue, 0) AS margin_pct, 100 * profit_ly / nullif(revenue_ly, 0) AS margin_ly_pct,
       revenue - revenue_ly AS revenue_yoy, 100 * (revenue - revenue_ly) / nullif(revenue_ly, 0) AS revenue_yoy_pct,
       100 * (profit - profit_ly) / nullif(profit_ly, 0) AS profit_yoy_pct,
       margin_pct - margin_ly_pct AS margin_change_pp,
       CASE WHEN margin_change_pp IS NULL OR profit * revenue_ly >= profit_ly * revenue THEN '#1E7B4F'
            WHEN 50 * (profit_ly * revenue - profit * revenue_ly) >= revenue * revenue_ly THEN '#B3261E'
            ELSE '#E8A33D' END AS kpi_colour
FROM cell
