WITH cell AS (
    SELECT region, year, revenue_target AS target, actual, actual - revenue_target AS variance
    FROM (SELECT region, year, sum(sales) AS actual FROM fact_lines GROUP BY ALL)
    FULL JOIN target_facts USING (region, year)
)
SELECT *, 100 * actual / nullif(target, 0) AS attainment_pct, 100 * variance / nullif(target, 0) AS variance_pct,
       CASE WHEN actual >= target THEN 'met' WHEN actual < target THEN 'missed'
            ELSE if(target IS NULL, 'NO TARGET SET', 'TARGET WITH NO ACTUAL') END AS status,
       target / nullif(actual, 0) AS target_to_actual_ratio,
       coalesce(target_to_actual_ratio NOT BETWEEN 0.5 AND 2, false) AS implausible,
       variance - (SELECT variance FROM cell WHERE region = this.region AND year = this.year - 1) AS variance_change
FROM cell AS this
