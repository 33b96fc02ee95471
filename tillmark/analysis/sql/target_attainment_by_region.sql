SELECT region, count(*) AS years_with_a_target, count(*) FILTER (actual >= revenue_target) AS years_met,
       sum(revenue_target) AS total_target, sum(actual) AS total_actual,
       100 * total_actual / nullif(total_target, 0) AS attainment_pct,
       max(100 * actual / nullif(revenue_target, 0)) FILTER (year = 2021) AS attainment_2021_pct
FROM (SELECT region, year, sum(sales) AS actual FROM fact_lines GROUP BY ALL) JOIN target_facts USING (region, year)
GROUP BY region
