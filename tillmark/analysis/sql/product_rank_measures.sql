SELECT product_name, sum(quantity)::BIGINT AS units, sum(sales) AS revenue,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct,
       if(revenue IS NULL, NULL, dense_rank() OVER (ORDER BY revenue DESC)) AS revenue_rank,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_revenue,
       if(revenue IS NULL, NULL, 100 * sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0))
           AS cumulative_revenue_pct
FROM fact_lines
GROUP BY product_name
