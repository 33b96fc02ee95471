WITH cell AS (
    SELECT region, year, sum(sales) AS revenue, sum(profit) AS profit,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin,
           sum(sum(sales)) OVER (PARTITION BY year, sub_category) AS weight
    FROM fact_lines GROUP BY region, year, sub_category
)
SELECT region, year, 100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
       sum(margin * weight) / nullif(sum(weight) FILTER (margin IS NOT NULL), 0) AS mix_adjusted_margin_pct,
       margin_pct - mix_adjusted_margin_pct AS mix_effect_pp
FROM cell
GROUP BY region, year
