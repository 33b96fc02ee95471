SELECT year, 100 * sum(profit) / nullif(sum(sales), 0) AS margin_all_pct,
       100 * sum(profit) FILTER (category <> 'Furniture') / nullif(sum(sales) FILTER (category <> 'Furniture'), 0)
           AS margin_excl_furniture_pct
FROM fact_lines
GROUP BY year
