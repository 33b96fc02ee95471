WITH cell AS (
    SELECT CASE WHEN discount = 0 THEN '1 0%' WHEN discount < 0.2 THEN '2 1-19%' WHEN discount < 0.3 THEN '3 20-29%'
                WHEN discount < 0.5 THEN '4 30-49%' ELSE '5 50%+' END AS band,
           year, sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY year), 0) AS weight,
           sum(profit) / nullif(sum(sales), 0) AS margin
    FROM fact_lines WHERE discount IS NOT NULL GROUP BY 1, 2
),
effect AS (
    SELECT band, 100 * early.weight AS pct_of_revenue_2018, 100 * late.weight AS pct_of_revenue_2021,
           100 * early.margin AS margin_2018_pct, 100 * late.margin AS margin_2021_pct,
           100 * (late.weight - early.weight) * early.margin AS mix_effect_pp,
           100 * late.weight * (late.margin - early.margin) AS rate_effect_pp
    FROM (FROM cell WHERE year = 2018) AS early FULL JOIN (FROM cell WHERE year = 2021) AS late USING (band)
)
SELECT *, mix_effect_pp + rate_effect_pp AS total_effect_pp
FROM (FROM effect UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, sum(mix_effect_pp), sum(rate_effect_pp) FROM effect)
