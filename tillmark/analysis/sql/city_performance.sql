WITH cell AS (
    SELECT region, state, city, count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
    FROM fact_lines GROUP BY ALL
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER whole, 0) AS pct_of_state_revenue,
       margin_pct - 100 * sum(profit) OVER whole / nullif(sum(revenue) OVER whole, 0) AS margin_vs_state_pp
FROM cell
WINDOW whole AS (PARTITION BY region, state)
