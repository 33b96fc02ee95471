WITH cell AS (
    SELECT cut, member, year, sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY cut, year), 0) AS weight,
           sum(profit) / nullif(sum(sales), 0) AS margin
    FROM (SELECT *, unnest(['discount_band', 'sub_category', 'region']) AS cut,
                 unnest([[discount > 0, discount >= 0.2, discount >= 0.3, discount >= 0.5]::TEXT, sub_category, region])
                     AS member
          FROM fact_lines)
    GROUP BY cut, member, year
),
effect AS (
    SELECT cell.cut,
           (SELECT max(margin_pct) FILTER (year = 2021) - max(margin_pct) FILTER (year = 2018) FROM sales_kpis)
               AS margin_change_pp,
           100 * sum((late.weight - cell.weight) * cell.margin) AS mix_effect_pp,
           100 * sum(late.weight * (late.margin - cell.margin)) AS rate_effect_pp
    FROM cell
    LEFT JOIN cell AS late
      ON cell.year = 2018 AND late.year = 2021 AND cell.cut = late.cut AND cell.member IS NOT DISTINCT FROM late.member
    GROUP BY cell.cut
)
SELECT *, margin_change_pp - mix_effect_pp - rate_effect_pp AS other_effect_pp FROM effect
