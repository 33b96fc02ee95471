WITH line AS (
    SELECT year + ahead AS bridged, ahead = 0 AS is_now, region, sub_category, sales, profit, is_returned,
           (discount > 0)::INT + (discount >= 0.2)::INT + (discount >= 0.3)::INT + (discount >= 0.5)::INT AS band,
           if(ahead = 1, sales, NULL) AS old_sales, if(ahead = 1, profit, NULL) AS old_profit
    FROM (SELECT *, unnest([0, 1]) AS ahead FROM flagged_lines)
),
based AS (
    SELECT *, sum(old_profit) OVER whole / nullif(sum(old_sales) OVER whole, 0) AS m0,
           coalesce(sum(old_profit) OVER place / nullif(sum(old_sales) OVER place, 0), m0) AS m1,
           coalesce(sum(old_profit) OVER kind / nullif(sum(old_sales) OVER kind, 0), m1) AS m2,
           coalesce(sum(old_profit) OVER depth / nullif(sum(old_sales) OVER depth, 0), m2) AS m3
    FROM line
    WINDOW whole AS (PARTITION BY bridged), place AS (PARTITION BY bridged, region),
           kind AS (PARTITION BY bridged, region, sub_category),
           depth AS (PARTITION BY bridged, region, sub_category, band)
)
SELECT bridged AS year, sum(sales * m0) FILTER (is_now) - sum(old_profit) AS volume_effect,
       sum(sales * m1) FILTER (is_now) - sum(sales * m0) FILTER (is_now) AS regional_mix_effect,
       sum(sales * m2) FILTER (is_now) - sum(sales * m1) FILTER (is_now) AS product_mix_effect,
       sum(sales * m3) FILTER (is_now) - sum(sales * m2) FILTER (is_now) AS discount_mix_effect,
       sum(profit) FILTER (is_now) - sum(sales * m3) FILTER (is_now) AS rate_effect,
       coalesce(sum(if(is_now, -profit, profit)) FILTER (is_returned), 0) AS returns_effect,
       sum(profit) FILTER (is_now) - sum(old_profit) + returns_effect AS net_profit_change
FROM based
GROUP BY bridged
HAVING count(DISTINCT is_now) = 2
