WITH totals AS (
    SELECT year, sum(sales) AS revenue, sum(profit) AS profit, sum(profit) / nullif(sum(sales), 0) AS margin
    FROM fact_lines GROUP BY year
)
SELECT this.year, this.profit - earlier.profit AS profit_change,
       (this.revenue - earlier.revenue) * earlier.margin AS volume_effect,
       (this.margin - earlier.margin) * this.revenue AS margin_rate_effect,
       volume_effect + margin_rate_effect - profit_change AS residual
FROM totals AS this ASOF JOIN totals AS earlier ON this.year > earlier.year
WHERE earlier.profit IS NOT NULL
