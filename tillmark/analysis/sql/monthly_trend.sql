WITH month AS (
    SELECT days.year_month, month_index, sum(sales) AS revenue, sum(profit) AS profit, count(order_id) AS lines
    FROM calendar_days AS days LEFT JOIN fact_lines ON date_key = order_date
    GROUP BY ALL
)
SELECT this.year_month, this.revenue, this.profit, 100 * this.profit / nullif(this.revenue, 0) AS margin_pct,
       previous.revenue AS revenue_prev_month, ly.revenue AS revenue_ly,
       100 * (this.revenue - ly.revenue) / nullif(ly.revenue, 0) AS revenue_yoy_pct,
       100 * (this.profit - ly.profit) / nullif(ly.profit, 0) AS profit_yoy_pct,
       (SELECT avg(revenue) FROM month WHERE this.month_index - month_index BETWEEN 0 AND 2) AS revenue_ma3,
       100 * this.revenue / nullif(opening.revenue, 0) AS revenue_index,
       100 * this.profit / nullif(opening.profit, 0) AS profit_index
FROM month AS this
LEFT JOIN month AS previous ON previous.month_index = this.month_index - 1
LEFT JOIN month AS ly ON ly.month_index = this.month_index - 12
LEFT JOIN (SELECT * FROM month WHERE lines > 0 ORDER BY month_index LIMIT 1) AS opening ON true
