WITH cell AS (
    SELECT if(grouping(region) = 1, 'company', 'region') AS level, region, bucket,
           100 * sum(profit) FILTER (year = 2018) / nullif(sum(sales) FILTER (year = 2018), 0) AS margin_2018_pct,
           100 * sum(profit) FILTER (year = 2021) / nullif(sum(sales) FILTER (year = 2021), 0) AS margin_2021_pct,
           margin_2021_pct - margin_2018_pct AS change_pp, sum(sales) FILTER (year = 2021) AS revenue_2021
    FROM (SELECT *, if(discount = 0, 'sold at full price', 'sold at a discount') AS bucket FROM fact_lines)
    WHERE year IN (2018, 2021) AND discount IS NOT NULL
    GROUP BY bucket, ROLLUP (region)
),
benchmark AS (SELECT margin_2021_pct FROM cell WHERE region = 'South' AND bucket = 'sold at full price')
SELECT *, if(level = 'region' AND bucket = 'sold at full price',
             revenue_2021 * ((FROM benchmark) - margin_2021_pct) / 100, NULL) AS gap_value
FROM cell
