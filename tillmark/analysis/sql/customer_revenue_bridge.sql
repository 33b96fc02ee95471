WITH moved AS (
    SELECT this_year, customer_id,
           coalesce(sum(sales) FILTER (year = this_year), 0) AS now,
           coalesce(sum(sales) FILTER (year = this_year - 1), 0) AS earlier,
           coalesce(sum(if(year = this_year, profit, -profit)) FILTER (year >= this_year - 1), 0) AS gained,
           CASE WHEN max(year) < this_year THEN 'lapsed' WHEN min(year) = this_year THEN 'new'
                WHEN NOT bool_or(year = this_year - 1) THEN 'reactivated'
                WHEN now > earlier THEN 'grew' ELSE 'held or shrank' END AS movement
    FROM unnest([2019, 2020, 2021]) AS years(this_year) JOIN fact_lines ON year <= this_year
    GROUP BY this_year, customer_id
    HAVING max(year) >= this_year - 1
)
SELECT this_year AS year, movement, count(*) AS customers, sum(earlier) AS prior_revenue, sum(now) AS revenue,
       sum(now - earlier) AS revenue_change, sum(gained) AS profit_change,
       100 * revenue_change / nullif(sum(sum(earlier)) OVER (PARTITION BY this_year), 0) AS growth_contribution_pct
FROM moved
GROUP BY this_year, movement
