SELECT state, region, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct,
       row_number() OVER (ORDER BY revenue DESC, state, region) <= 10 AS is_top_ten,
       coalesce(sum(profit) < 0, false) AS is_loss_making
FROM fact_lines
GROUP BY state, region
