WITH cell AS (
    SELECT if(grouping(region) = 1, 'company', 'region') AS level, year, region, sum(sales) AS revenue,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
    FROM fact_lines GROUP BY CUBE (year, region) HAVING count(*) > 0
),
targeted AS (
    SELECT *, sum(revenue) OVER (PARTITION BY level, year) AS revenue_all_regions,
           (SELECT sum(revenue_target) FROM target_facts AS goal
            WHERE goal.year BETWEEN coalesce(cell.year, 2018) AND coalesce(cell.year, 2021)
              AND goal.region IN (SELECT region FROM fact_lines)
              AND (level = 'company' OR goal.region = cell.region)) AS revenue_target
    FROM cell
)
SELECT *, 100 * revenue / nullif(revenue_target, 0) AS attainment_pct, revenue - revenue_target AS variance,
       CASE WHEN revenue >= revenue_target THEN 'Met' WHEN revenue < revenue_target THEN 'Missed'
            ELSE if(revenue IS NULL, 'No actuals', 'No target set') END AS status
FROM targeted
